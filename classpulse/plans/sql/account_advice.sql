-- Every account with its newest summary and the advice that follows from it.
WITH newest AS (
    SELECT *
    FROM insights
    WHERE type = 'analytics'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, insight_id DESC) = 1
)
SELECT user_id, insight_id, created_at, accuracy, engagement_score, weak_topic,
       CASE WHEN insight_id IS NULL THEN 'START' WHEN accuracy < 50 THEN 'REVIEW'
            WHEN engagement_score < 30 THEN 'ENGAGE' ELSE 'ADVANCE' END AS code,
       CASE code
       WHEN 'START' THEN 'Keep learning to unlock personalized recommendations!'
       WHEN 'REVIEW' THEN
           printf('We noticed you''re struggling with %s. Consider reviewing beginner materials.',
                  coalesce(nullif(weak_topic, ''), 'recent topics'))
       WHEN 'ENGAGE' THEN
           'Your engagement is low. Try a short, interactive quiz to get back on track!'
       ELSE 'Great job! You are performing well. Try advanced challenges to earn more points!'
       END AS recommendation
FROM accounts LEFT JOIN newest USING (user_id)
