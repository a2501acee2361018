WITH totals AS (
    SELECT department, department || '-' || year || '-' || section AS section_id,
           window_start, window_end, last(mentor_id ORDER BY ts, seq) AS mentor_id,
           count(*) AS events, count(*) FILTER (correct) AS high
    FROM {{answers}}
    GROUP BY department, year, section, window_start, window_end
)
SELECT * EXCLUDE (high), ((200 * high + events) // (2 * events)) / 100 AS focus_index,
       high, 0::BIGINT AS medium, events - high AS low
FROM totals
