SELECT department, window_start, count(*) AS events,
       trunc(count(*) FILTER (correct) / count(*) * 100)::INT AS focus_index
FROM (SELECT DISTINCT * FROM {{answers}})
GROUP BY ALL
