SELECT user_id, window_end, quizzes, correct, engagement_score, weak_topic,
       CASE WHEN accuracy < 50 THEN 'REVIEW' WHEN engagement_score < 30 THEN 'ENGAGE'
            ELSE 'ADVANCE' END AS code
FROM {{learning_totals}}
QUALIFY window_end = max(window_end) OVER (PARTITION BY user_id)
