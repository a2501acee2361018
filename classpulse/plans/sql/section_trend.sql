WITH trends AS (
    SELECT * EXCLUDE (events),
           CASE sign(focus_index - lag(focus_index) OVER history)
                WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' ELSE 'STABLE' END AS trend
    FROM {{section_focus}}
    WINDOW history AS (PARTITION BY department, section_id ORDER BY window_start)
)
SELECT *, concat_ws('|', if(focus_index < 0.5, 'Low Focus Index', NULL),
                         if(trend = 'DECLINING', 'Performance Declining', NULL)) AS reasons
FROM trends
