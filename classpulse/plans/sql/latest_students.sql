SELECT user_id, insight_id, created_at, accuracy, focus_score, status, trend,
       coalesce(is_at_risk, false) AS is_at_risk
FROM insights
WHERE type = 'STUDENT' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, insight_id DESC) = 1
