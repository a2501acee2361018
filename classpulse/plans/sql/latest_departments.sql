SELECT department, insight_id, created_at, focus_index
FROM insights
WHERE type = 'DEPARTMENT_ANALYTICS' AND department IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY department ORDER BY created_at DESC, insight_id DESC) = 1
