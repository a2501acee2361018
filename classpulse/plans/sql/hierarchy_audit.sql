WITH checked AS (
    SELECT *, department || '_' || year || '_' || section AS class,
           class IS NOT NULL AND NOT (regexp_matches(user_id, '_[0-9]+$')
                                      AND regexp_replace(user_id, '_[0-9]+$', '') = class) AS wrong
    FROM focus_events
    WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS events, count(*) FILTER (class IS NULL) AS incomplete,
       count(*) FILTER (wrong) AS mismatched,
       count(DISTINCT (department, year, section)) FILTER (class IS NOT NULL) AS placements,
       max(ts) FILTER (class IS NULL OR wrong) AS last_fault
FROM checked
GROUP BY user_id
HAVING last_fault IS NOT NULL
