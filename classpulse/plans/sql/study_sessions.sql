WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM activity_events
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'quiz_result') AS quizzes,
       count(*) FILTER (event_type = 'quiz_result' AND is_correct) AS correct,
       coalesce(sum(duration) FILTER (event_type = 'time_spent'), 0)::BIGINT AS time_spent,
       count(DISTINCT topic) AS topics, events * 10 + time_spent // 60 AS engagement_score
FROM numbered
GROUP BY user_id, session
