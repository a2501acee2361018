WITH contents AS (
    SELECT insight_id, type, created_at,
           json_array(type, user_id, section_id, department, mentor_id, accuracy, focus_index,
                      focus_score, status, trend, is_at_risk, reasons, severity, message,
                      distribution, section, time_spent, engagement_score, weak_topic,
                      alert)::VARCHAR AS content
    FROM insights
), gaps AS (
    SELECT *, created_at >= lag(created_at) OVER alike + INTERVAL 5 SECOND AS opens
    FROM contents
    WINDOW alike AS (PARTITION BY content ORDER BY created_at, insight_id)
), chains AS (
    SELECT *, count(*) FILTER (opens) OVER alike AS chain
    FROM gaps
    WINDOW alike AS (PARTITION BY content ORDER BY created_at, insight_id)
)
SELECT first(insight_id ORDER BY created_at, insight_id) AS insight_id, type,
       min(created_at) AS created_at, count(*) AS copies
FROM chains
GROUP BY content, chain, type
