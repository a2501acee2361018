SELECT mentor_id, (row_number() OVER newest_first)::INT AS rank,
       insight_id, created_at, section, severity, message
FROM insights
WHERE type = 'MENTOR_ALERT' AND mentor_id IS NOT NULL
WINDOW newest_first AS (PARTITION BY mentor_id
                        ORDER BY created_at DESC, section NULLS LAST, insight_id DESC)
QUALIFY rank <= 20
