SELECT max(created_at) AS as_of,
       count(DISTINCT user_id) FILTER (type = 'STUDENT') AS total_active,
       coalesce(avg(focus_index) FILTER (type = 'DEPARTMENT_ANALYTICS'), 0) AS global_focus_index,
       count(*) FILTER (is_at_risk AND created_at + INTERVAL 60 SECOND
                                       >= (SELECT max(created_at) FROM insights)) AS at_risk_count
FROM insights
