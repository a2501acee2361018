WITH healthy AS (
    SELECT section_id, created_at AS recovered_at,
           first(focus_index ORDER BY insight_id) AS recovered_index
    FROM insights
    WHERE type = 'SECTION_ANALYTICS' AND focus_index >= 0.5 AND coalesce(trend, '') != 'DECLINING'
    GROUP BY ALL
)
SELECT insight_id, mentor_id, section, severity, recovered_at, recovered_index,
       (epoch_us(recovered_at) - epoch_us(created_at)) / 1e6 AS seconds_to_recover
FROM (SELECT * FROM insights WHERE type = 'MENTOR_ALERT') AS alerts
ASOF LEFT JOIN healthy ON section = healthy.section_id AND created_at < recovered_at
