WITH archive AS MATERIALIZED (SELECT * FROM focus_events),
cutover AS (
    SELECT coalesce(time_bucket(INTERVAL 10 SECOND, max(ts)) + INTERVAL 10 SECOND, '-infinity')
    FROM archive
)
SELECT if(window_start < (FROM cutover), 'archive', 'live') AS origin, *
FROM (
    WITH focus_events AS MATERIALIZED (
        SELECT * FROM archive
        UNION ALL BY NAME SELECT * FROM {{parse_focus_events}} WHERE ts >= (FROM cutover)
    )
    SELECT * FROM {{focus_job_backfill}}
)
