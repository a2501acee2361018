WITH accounts AS (SELECT unnest(['66d3a1c07e5b94f2ff000000', 'nobody']) AS user_id),
found AS (
    SELECT 'recommendation' AS route, user_id AS lookup_id, 1 AS rank, insight_id, recommendation
    FROM {{account_advice}}
    UNION ALL
    SELECT 'department', department, rank, insight_id, NULL
    FROM {{recent_section_insights}} WHERE department = 'AERO'
    UNION ALL
    SELECT 'mentor', mentor_id, rank, insight_id, NULL
    FROM {{mentor_alert_history}} WHERE mentor_id = 'mentor_ROBO_1_LAB'
    UNION ALL
    SELECT 'section', 'AERO-2-A',
           row_number() OVER (ORDER BY focus_score DESC NULLS LAST, user_id), insight_id, NULL
    FROM {{latest_students}} WHERE starts_with(user_id, 'AERO_2_A')
    UNION ALL
    SELECT 'user', user_id, 1, insight_id, NULL
    FROM {{latest_user_insight}} WHERE user_id = '66d3a1c07e5b94f2ff000000'
)
SELECT route, lookup_id, rank::INT AS rank, insight_id, created_at, type, user_id, section_id,
       mentor_id, accuracy, focus_score, focus_index, status, trend, is_at_risk, section, severity,
       message, engagement_score, weak_topic, alert, recommendation
FROM found LEFT JOIN insights USING (insight_id)
