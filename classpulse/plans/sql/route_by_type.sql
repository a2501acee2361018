WITH messages AS (SELECT * FROM result_messages),
routes (type, route, subject, measure) AS (
    VALUES ('STUDENT', 'students', 'user_id', 'focus_score'),
           ('SECTION_ANALYTICS', 'sections', 'section_id', 'focus_index'),
           ('DEPARTMENT_ANALYTICS', 'departments', 'department', 'focus_index'),
           ('MENTOR_ALERT', 'alerts', 'mentor_id', NULL)
)
SELECT seq, ts, route,
       max(raw) FILTER (name = subject AND kind NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS entity_id,
       max(number) FILTER (name = measure) AS metric
FROM messages
JOIN routes ON type = try(value ->> 'type')
JOIN {{json_members}} USING (seq)
GROUP BY ALL
