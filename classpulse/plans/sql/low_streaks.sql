-- Every student window with the number of low windows in a row that end with it.
WITH runs AS (
    SELECT *, count(*) FILTER (accuracy >= 0.4)
                  OVER (PARTITION BY user_id ORDER BY window_start) AS run
    FROM {{student_focus}}
)
SELECT *, count(*) FILTER (accuracy < 0.4)
              OVER (PARTITION BY user_id, run ORDER BY window_start) AS low_streak
FROM runs
