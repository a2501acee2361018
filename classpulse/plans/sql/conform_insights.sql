WITH messages AS (SELECT * FROM result_messages WHERE try(json_type(value)) = 'OBJECT'),
misfits AS (
    SELECT seq
    FROM {{json_members}}
    WHERE CASE
        WHEN name IN ('accuracy', 'focus_index', 'focus_score', 'time_spent', 'engagement_score')
            THEN raw != '' AND number IS NULL
        WHEN name = 'is_at_risk' THEN raw NOT IN ('', 'true', 'false', 'yes', 'no', '1', '0')
        WHEN name IN ('type', 'user_id', 'section_id', 'department', 'mentor_id', 'status',
                      'trend', 'severity', 'message', 'section', 'weak_topic', 'alert')
            THEN kind IN ('OBJECT', 'ARRAY')
    END
), accepted AS MATERIALIZED (
    SELECT seq, ts, value AS v FROM messages ANTI JOIN misfits USING (seq)
)
SELECT seq AS insight_id, ts AS created_at, v ->> 'type' AS type, v ->> 'user_id' AS user_id,
       v ->> 'section_id' AS section_id, v ->> 'department' AS department,
       v ->> 'mentor_id' AS mentor_id, try_cast(v ->> 'accuracy' AS DOUBLE) AS accuracy,
       try_cast(v ->> 'focus_index' AS DOUBLE) AS focus_index,
       trunc(try_cast(v ->> 'focus_score' AS DOUBLE))::INT AS focus_score,
       v ->> 'status' AS status, v ->> 'trend' AS trend,
       coalesce((v ->> 'is_at_risk') IN ('true', 'yes', '1'), false) AS is_at_risk,
       coalesce(array_to_string(v ->> '$.reasons[*]', '|'), '') AS reasons,
       v ->> 'severity' AS severity, v ->> 'message' AS message,
       trunc(try_cast(v ->> '$.distribution.high' AS DOUBLE))::BIGINT AS high,
       trunc(try_cast(v ->> '$.distribution.medium' AS DOUBLE))::BIGINT AS medium,
       trunc(try_cast(v ->> '$.distribution.low' AS DOUBLE))::BIGINT AS low,
       v ->> 'section' AS section,
       trunc(try_cast(v ->> 'time_spent' AS DOUBLE))::BIGINT AS time_spent,
       trunc(try_cast(v ->> 'engagement_score' AS DOUBLE))::BIGINT AS engagement_score,
       v ->> 'weak_topic' AS weak_topic, v ->> 'alert' AS alert
FROM accepted
