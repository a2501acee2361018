WITH windows AS (
    SELECT user_id,
           time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(unnest([0, 30, 60, 90])) AS window_start
    FROM activity_events
    WHERE user_id IS NOT NULL
)
SELECT user_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       'Low engagement detected in last 2 mins' AS alert
FROM windows
GROUP BY user_id, window_start
HAVING count(*) = 1
