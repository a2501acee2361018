SELECT * FROM {{low_engagement_alerts}}
