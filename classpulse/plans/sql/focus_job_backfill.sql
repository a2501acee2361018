SELECT * REPLACE (coalesce(is_at_risk, false) AS is_at_risk), window_end AS created_at
FROM {{focus_insights}}
