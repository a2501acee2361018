WITH totals AS (
    SELECT user_id, topic, count(*) AS quizzes, count(*) FILTER (is_correct) AS correct
    FROM activity_events
    WHERE event_type = 'quiz_result' AND user_id IS NOT NULL AND topic IS NOT NULL
    GROUP BY ALL
), everyone AS (
    SELECT topic, sum(correct) / sum(quizzes) * 100 AS topic_accuracy FROM totals GROUP BY topic
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY correct / quizzes, quizzes DESC, topic))::INT AS rank,
       topic, quizzes, correct / quizzes * 100 AS accuracy, topic_accuracy
FROM totals JOIN everyone USING (topic)
WHERE quizzes >= 3 AND correct / quizzes < 0.5
QUALIFY rank <= 3
