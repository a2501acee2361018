-- What each learner did in each 5-minute window.
WITH totals AS (
    SELECT user_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS events,
           count(*) FILTER (event_type = 'quiz_result') AS quizzes,
           count(*) FILTER (event_type = 'quiz_result' AND is_correct) AS correct,
           coalesce(sum(duration) FILTER (event_type = 'time_spent'), 0)::BIGINT AS time_spent,
           last(topic ORDER BY ts, seq) FILTER (topic IS NOT NULL) AS last_topic
    FROM activity_events
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, window_start + INTERVAL 5 MINUTE AS window_end,
       if(quizzes = 0, 0, round((correct / quizzes * 100)::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE)
           AS accuracy,
       events * 10 + time_spent // 60 AS engagement_score,
       if(correct * 2 < quizzes, coalesce(last_topic, ''), '') AS weak_topic
FROM totals
