WITH kept AS (
    SELECT *, CASE WHEN accuracy < 50 THEN 'REVIEW' WHEN engagement_score < 30 THEN 'ENGAGE'
                   ELSE 'ADVANCE' END AS code
    FROM insights
    WHERE type = 'analytics' AND user_id IS NOT NULL
      AND accuracy IS NOT NULL AND engagement_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, created_at)
                               ORDER BY created_at DESC, insight_id DESC) = 1
), steps AS (
    SELECT user_id, code, lead(code, 1, 'NONE') OVER history AS next_code,
           lead(accuracy) OVER history - accuracy AS accuracy_step,
           lead(engagement_score) OVER history - engagement_score AS engagement_step
    FROM kept
    WINDOW history AS (PARTITION BY user_id ORDER BY created_at)
)
SELECT code, next_code, count(*) AS cases, count(DISTINCT user_id) AS learners,
       avg(accuracy_step) AS accuracy_change, avg(engagement_step) AS engagement_change
FROM steps
GROUP BY ALL
