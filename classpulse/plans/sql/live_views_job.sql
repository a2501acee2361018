WITH entries AS MATERIALIZED (
    SELECT insight_id AS seq, type,
           CASE type WHEN 'STUDENT' THEN user_id WHEN 'SECTION_ANALYTICS' THEN section_id
                     WHEN 'DEPARTMENT_ANALYTICS' THEN department
                     WHEN 'MENTOR_ALERT' THEN section END AS entity_id,
           created_at AS ts, mentor_id, focus_score, focus_index, status, trend, is_at_risk,
           severity, message
    FROM {{conform_insights}}
)
SELECT *
FROM entries
WHERE type != 'MENTOR_ALERT' AND entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY type, entity_id ORDER BY ts DESC, seq DESC) = 1
UNION ALL
SELECT *
FROM entries
WHERE type = 'MENTOR_ALERT'
QUALIFY row_number() OVER (ORDER BY ts DESC, entity_id NULLS LAST, seq DESC) <= 10
