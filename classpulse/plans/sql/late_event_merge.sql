WITH punctual AS (
    SELECT *
    FROM focus_events
    QUALIFY max(ts) OVER (ORDER BY seq) < time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 15 SECOND
), earlier AS (
    WITH focus_events AS (SELECT * FROM punctual)
    SELECT * FROM {{student_trend}}
)
SELECT user_id, window_start, if(earlier.status IS NULL, 'inserted', 'updated') AS action,
       changed.accuracy, changed.focus_score, changed.status, changed.trend, changed.is_at_risk,
       earlier.focus_score AS old_focus_score, earlier.is_at_risk AS old_is_at_risk
FROM (SELECT * FROM {{student_trend}} EXCEPT SELECT * FROM earlier) AS changed
LEFT JOIN earlier USING (user_id, window_start)
