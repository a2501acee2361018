SELECT department, list_order, coalesce(focus_index, 0) AS focus_index, created_at
FROM departments LEFT JOIN {{latest_departments}} USING (department)
