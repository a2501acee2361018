-- The messages of all three raw topics.
SELECT 'focus_messages' AS source, * FROM focus_messages
UNION ALL SELECT 'activity_messages', * FROM activity_messages
UNION ALL SELECT 'result_messages', * FROM result_messages
