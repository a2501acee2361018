WITH focus_events AS MATERIALIZED {{parse_focus_events}}
SELECT * FROM {{focus_results}}
