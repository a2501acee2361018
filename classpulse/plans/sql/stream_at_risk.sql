WITH streaks AS (
    SELECT *, lag(low_streak) OVER (PARTITION BY user_id ORDER BY window_start) AS earlier
    FROM {{low_streaks}}
)
SELECT user_id, window_end, if(low_streak = 2, 'ENTER', 'LEAVE') AS action, accuracy,
       if(low_streak = 2, 2, earlier) AS low_windows
FROM streaks
WHERE low_streak = 2 OR (low_streak = 0 AND earlier >= 2)
