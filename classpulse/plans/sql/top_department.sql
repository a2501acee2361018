SELECT coalesce(first(department ORDER BY focus_index DESC, department), 'N/A') AS department,
       max(focus_index) AS focus_index
FROM {{latest_departments}}
WHERE focus_index IS NOT NULL
