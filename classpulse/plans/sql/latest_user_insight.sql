SELECT user_id, insight_id, created_at, type, accuracy, focus_score, engagement_score,
       weak_topic, alert
FROM insights
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY created_at DESC, type DESC NULLS LAST, insight_id DESC) = 1
