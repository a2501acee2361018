WITH seen AS (
    SELECT user_id, max(ts) AS last_seen,
           epoch_us((SELECT max(ts) FROM activity_events)) - epoch_us(max(ts)) AS away,
           last(topic ORDER BY ts, seq) FILTER (topic IS NOT NULL) AS last_topic
    FROM activity_events
    GROUP BY user_id
)
SELECT user_id, username, coalesce(points, 0) AS points,
       if(last_seen IS NULL, 'never', 'lapsed') AS state, last_seen,
       (away // 86400000000)::INT AS days_away, last_topic
FROM accounts LEFT JOIN seen USING (user_id)
WHERE last_seen IS NULL OR away > 7 * 86400000000
