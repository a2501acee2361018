WITH votes AS (
    SELECT department, year, section, timezone('UTC', ts)::DATE AS day, mentor_id, count(*) AS n
    FROM focus_events
    WHERE department || year || section || mentor_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT department, year, section, day, first(mentor_id ORDER BY n DESC, mentor_id) AS mentor_id
    FROM votes
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY department, year, section ORDER BY day)
            - row_number() OVER (PARTITION BY department, year, section, mentor_id ORDER BY day)
           AS run
    FROM days
)
SELECT department, year, section, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY department, year, section ORDER BY min(day)) AS valid_to,
       mentor_id, count(*) AS active_days
FROM runs
GROUP BY department, year, section, mentor_id, run
