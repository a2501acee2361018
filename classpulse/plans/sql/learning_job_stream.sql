WITH activity_events AS MATERIALIZED {{parse_activity_events}}
SELECT * FROM {{learning_insights}}
