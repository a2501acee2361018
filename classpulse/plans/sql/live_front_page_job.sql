WITH insights AS MATERIALIZED {{conform_insights}}
SELECT * FROM {{dashboard_refresh_job}}
