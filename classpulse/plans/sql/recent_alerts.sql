SELECT (row_number() OVER newest_first)::INT AS rank,
       insight_id, created_at, mentor_id, section, severity, message
FROM insights
WHERE type = 'MENTOR_ALERT'
WINDOW newest_first AS (ORDER BY created_at DESC, section NULLS LAST, insight_id DESC)
QUALIFY rank <= 10
