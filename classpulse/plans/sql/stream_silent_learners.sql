SELECT user_id, ts AS last_seen, ts + INTERVAL 120 SECOND AS alert_at
FROM (SELECT DISTINCT user_id, ts FROM activity_events WHERE user_id IS NOT NULL)
QUALIFY coalesce(lead(ts) OVER (PARTITION BY user_id ORDER BY ts),
                 (SELECT max(ts) FROM activity_events)) > alert_at
