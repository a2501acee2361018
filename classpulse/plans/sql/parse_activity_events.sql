WITH messages AS (SELECT * FROM activity_messages)
SELECT seq, ts,
       max(text) FILTER (name = 'user_id') AS user_id,
       coalesce(max(text) FILTER (name = 'event_type'), '') AS event_type,
       max(text) FILTER (name = 'topic') AS topic,
       coalesce(max(flag) FILTER (name = 'is_correct'), false) AS is_correct,
       (max(whole) FILTER (name = 'duration'))::INT AS duration
FROM messages JOIN {{json_members}} USING (seq)
GROUP BY seq, ts
HAVING user_id IS NOT NULL
