WITH credited AS (
    SELECT * REPLACE (coalesce(last_value(topic IGNORE NULLS) OVER visit, '') AS topic)
    FROM activity_events
    WHERE user_id IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, ts) ORDER BY ts, seq)
)
SELECT topic, date_trunc('week', timezone('UTC', ts))::DATE AS week_start, count(*) AS events,
       count(DISTINCT user_id) AS learners, count(*) FILTER (event_type = 'quiz_result') AS quizzes,
       count(*) FILTER (event_type = 'quiz_result' AND is_correct) / greatest(quizzes, 1) * 100
           AS accuracy,
       coalesce(sum(duration) FILTER (event_type = 'time_spent'), 0)::BIGINT AS time_spent
FROM credited
GROUP BY topic, week_start
