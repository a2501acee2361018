WITH posted AS (
    SELECT *, coalesce(nullif(body, ''), '{}') AS text
    FROM activity_requests
    WHERE auth_user_id IS NOT NULL
), activity_messages AS (
    SELECT request_id AS seq, received_at AS ts,
           try(json_merge_patch(text, json_object('user_id', auth_user_id)))::VARCHAR AS value
    FROM posted
    WHERE try(json_type(text)) = 'OBJECT'
), activity_events AS {{parse_activity_events}},
insights AS (
    SELECT 0 AS insight_id, window_end AS created_at, 'analytics' AS type, *
    FROM {{learning_summary}}
)
SELECT user_id, created_at AS window_end, accuracy, engagement_score, weak_topic, code,
       recommendation
FROM {{account_advice}}
