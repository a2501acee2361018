WITH arrivals AS (
    SELECT DISTINCT 'focus_events' AS source, seq, ts, user_id,
           time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end
    FROM focus_events
    UNION ALL
    SELECT DISTINCT 'activity_events', seq, ts, user_id,
           time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE
    FROM activity_events
), clocked AS (
    SELECT *, max(ts) OVER (PARTITION BY source ORDER BY seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM arrivals
), choices AS (
    SELECT source, unnest([0, 5, 30, 300, 3600, 86400]) AS allowed_seconds
    FROM (SELECT unnest(['focus_events', 'activity_events']) AS source)
), marked AS (
    SELECT *, reached >= window_end + to_seconds(allowed_seconds) AS late
    FROM choices LEFT JOIN clocked USING (source)
)
SELECT source, allowed_seconds, count(seq) AS events, count(*) FILTER (late) AS late_events,
       count(DISTINCT (user_id, window_end)) FILTER (late) AS late_windows
FROM marked
GROUP BY ALL
