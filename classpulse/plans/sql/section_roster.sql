WITH students AS (
    SELECT *, replace(regexp_replace(user_id, '_[^_]*$', ''), '_', '-') AS section_id
    FROM {{latest_students}}
    WHERE contains(user_id, '_')
)
SELECT user_id, section_id,
       (row_number() OVER (PARTITION BY section_id
                           ORDER BY focus_score DESC NULLS LAST, user_id))::INT AS rank,
       focus_score, status, accuracy, is_at_risk, trend
FROM students
