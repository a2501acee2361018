SELECT * EXCLUDE (events),
       CASE sign(accuracy - lag(accuracy) OVER history)
            WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' ELSE 'STABLE' END AS trend,
       accuracy < 0.4 AND coalesce(lag(accuracy) OVER history < 0.4, false) AS is_at_risk
FROM {{student_focus}}
WINDOW history AS (PARTITION BY user_id ORDER BY window_start)
