SELECT department, window_start, window_end, count(*) AS events,
       trunc(count(*) FILTER (correct) / count(*) * 100)::INT AS focus_index
FROM {{answers}}
GROUP BY ALL
