SELECT section_id, insight_id, created_at, department, mentor_id, focus_index,
       distribution.high, distribution.medium, distribution.low, trend,
       coalesce(array_to_string(reasons, '|'), '') AS reasons
FROM insights
WHERE type = 'SECTION_ANALYTICS' AND section_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY section_id ORDER BY created_at DESC, insight_id DESC) = 1
