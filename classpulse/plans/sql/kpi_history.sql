WITH stamped AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, created_at + to_microseconds(59999999)) AS as_of
    FROM insights
), minutes AS (
    SELECT DISTINCT ON (as_of) as_of,
           count(DISTINCT user_id) FILTER (type = 'STUDENT') OVER so_far AS total_active,
           coalesce(avg(focus_index) FILTER (type = 'DEPARTMENT_ANALYTICS') OVER so_far, 0)
               AS global_focus_index
    FROM stamped
    WINDOW so_far AS (ORDER BY as_of)
)
SELECT minutes.*, count(created_at) AS at_risk_count
FROM minutes
LEFT JOIN (SELECT created_at FROM insights WHERE is_at_risk)
       ON created_at BETWEEN as_of - INTERVAL 60 SECOND AND as_of
GROUP BY ALL
