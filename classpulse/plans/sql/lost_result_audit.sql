WITH stored AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, created_at) AS window_end,
           CASE WHEN type = 'SECTION_ANALYTICS' THEN section_id
                WHEN type = 'DEPARTMENT_ANALYTICS' THEN department
                WHEN section IS NOT NULL THEN section
                WHEN message LIKE 'Section % focus index is %'
                    THEN regexp_extract(message, '^Section (.*) focus index is ', 1, 's')
           END AS entity_id
    FROM insights
), implied AS (
    SELECT 'SECTION_ANALYTICS' AS type,
           replace(regexp_replace(user_id, '_[^_]*$', ''), '_', '-') AS entity_id,
           window_end, insight_id
    FROM stored WHERE type = 'STUDENT' AND contains(user_id, '_')
    UNION ALL
    SELECT 'SECTION_ANALYTICS', entity_id, window_end, insight_id
    FROM stored WHERE type = 'MENTOR_ALERT'
    UNION ALL
    SELECT 'DEPARTMENT_ANALYTICS', department, window_end, insight_id
    FROM stored WHERE type = 'SECTION_ANALYTICS'
    UNION ALL
    SELECT 'MENTOR_ALERT', section_id, window_end, insight_id
    FROM stored WHERE type = 'SECTION_ANALYTICS' AND (focus_index < 0.4 OR trend = 'DECLINING')
)
SELECT type, entity_id, window_end, count(*) AS witnesses, min(insight_id) AS first_witness
FROM implied ANTI JOIN stored USING (type, entity_id, window_end)
WHERE entity_id IS NOT NULL
GROUP BY ALL
