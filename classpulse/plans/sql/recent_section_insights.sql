SELECT department, (row_number() OVER newest_first)::INT AS rank,
       insight_id, created_at, section_id, mentor_id, focus_index, trend
FROM insights
WHERE type = 'SECTION_ANALYTICS' AND department IS NOT NULL
WINDOW newest_first AS (PARTITION BY department
                        ORDER BY created_at DESC, section_id NULLS LAST, insight_id DESC)
QUALIFY rank <= 10
