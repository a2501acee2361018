SELECT 'analytics' AS type, * FROM {{learning_summary}}
UNION ALL BY NAME
SELECT 'alert' AS type, * FROM {{low_engagement_alerts}}
