SELECT *, (SELECT max(created_at) FROM insights) AS as_of
FROM (
    SELECT 'kpi' AS panel, unnest([1, 2, 3])::BIGINT AS place,
           unnest(['total_active', 'global_focus_index', 'at_risk_count']) AS label,
           unnest([total_active, floor(global_focus_index + 0.5), at_risk_count]) AS amount
    FROM {{global_kpis}}
    UNION ALL SELECT 'kpi', 4, department, focus_index FROM {{top_department}}
    UNION ALL SELECT 'departments', list_order, department, focus_index FROM {{department_overview}}
    UNION ALL SELECT 'leaders', rank, user_id, focus_score FROM {{leaderboard}}
    UNION ALL SELECT 'alerts', rank, message, NULL FROM {{recent_alerts}}
)
