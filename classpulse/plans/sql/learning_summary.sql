SELECT user_id, window_start, window_end, accuracy, time_spent, engagement_score, weak_topic
FROM {{learning_totals}}
