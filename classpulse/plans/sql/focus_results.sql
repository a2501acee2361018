-- All four types of focus result, as they are published.
SELECT type, window_start, window_end, user_id, section_id, department, mentor_id, accuracy,
       focus_score, status, focus_index, high, medium, low, trend, is_at_risk, reasons,
       severity, message
FROM (
    SELECT 'STUDENT' AS type, * FROM {{student_trend}}
    UNION ALL BY NAME SELECT 'SECTION_ANALYTICS' AS type, * FROM {{section_trend}}
    UNION ALL BY NAME SELECT 'DEPARTMENT_ANALYTICS' AS type, * FROM {{department_focus}}
    UNION ALL BY NAME SELECT 'MENTOR_ALERT' AS type, * EXCLUDE (department) FROM {{mentor_alerts}}
)
