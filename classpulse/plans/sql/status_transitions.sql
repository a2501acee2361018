WITH kept AS (
    SELECT *
    FROM insights
    WHERE type = 'STUDENT' AND user_id IS NOT NULL
      AND status IN ('HIGH_FOCUS', 'MEDIUM_FOCUS', 'LOW_FOCUS')
    QUALIFY row_number() OVER (PARTITION BY user_id, time_bucket(INTERVAL 10 SECOND, created_at)
                               ORDER BY created_at DESC, insight_id DESC) = 1
), steps AS (
    SELECT split_part(user_id, '_', 1) AS department, status AS from_status,
           lead(status) OVER (PARTITION BY user_id ORDER BY created_at) AS to_status
    FROM kept
)
SELECT department, from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY department, from_status) AS share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY department, from_status, to_status
