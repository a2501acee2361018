SELECT insight_id, created_at, mentor_id, section, message
FROM insights
WHERE type = 'MENTOR_ALERT' AND severity = 'CRITICAL'
  AND created_at >= (SELECT max(created_at) FROM insights) - INTERVAL 168 HOUR
