WITH described AS (
    SELECT insight_id, created_at, created_at::DATE AS day, type,
           CASE type WHEN 'SECTION_ANALYTICS' THEN section_id
                     WHEN 'DEPARTMENT_ANALYTICS' THEN department
                     WHEN 'MENTOR_ALERT' THEN mentor_id ELSE user_id END AS entity_id,
           CASE type WHEN 'STUDENT' THEN focus_score
                     WHEN 'analytics' THEN engagement_score ELSE focus_index END AS metric
    FROM insights
), shown AS (
    SELECT max_by(insight_id, (created_at, insight_id)) FROM described GROUP BY type, entity_id
    UNION SELECT insight_id FROM {{recent_section_insights}}
    UNION SELECT insight_id FROM {{mentor_alert_history}}
    UNION SELECT insight_id FROM {{recent_alerts}}
), judged AS (
    SELECT *, day >= (SELECT max(day) - 7 FROM described) OR insight_id IN (FROM shown) AS stays
    FROM described
)
SELECT day, type, entity_id,
       count(*) FILTER (stays) AS kept,
       count(*) FILTER (NOT stays) AS expired,
       count(metric) FILTER (NOT stays) AS metric_rows,
       coalesce(sum(metric) FILTER (NOT stays), 0) AS metric_sum,
       max(insight_id) FILTER (stays) AS last_kept_id
FROM judged
GROUP BY ALL
