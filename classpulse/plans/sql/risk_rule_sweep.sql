WITH windows AS (
    SELECT user_id, window_start, round(accuracy * 100) AS correct_percent,
           unnest([20, 30, 40, 50, 60]) AS limit_percent
    FROM {{student_focus}}
), runs AS (
    SELECT *, count(*) FILTER (correct_percent >= limit_percent)
                  OVER (PARTITION BY limit_percent, user_id ORDER BY window_start) AS run
    FROM windows
), lows AS (
    SELECT limit_percent, user_id, count(*) AS length
    FROM runs
    WHERE correct_percent < limit_percent
    GROUP BY limit_percent, user_id, run
), trials AS (
    SELECT limit_percent, unnest([1, 2, 3, 4]) AS streak
    FROM (SELECT unnest([20, 30, 40, 50, 60]) AS limit_percent)
)
SELECT trials.limit_percent, streak,
       coalesce(sum(length - streak + 1), 0)::BIGINT AS flagged_windows,
       count(DISTINCT user_id) AS flagged_students
FROM trials
LEFT JOIN lows ON lows.limit_percent = trials.limit_percent AND length >= streak
GROUP BY ALL
