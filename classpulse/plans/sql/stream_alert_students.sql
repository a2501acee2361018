SELECT alerts.insight_id AS alert_id, risks.user_id, alerts.mentor_id, alerts.section,
       count(*) AS risk_rows, min(risks.focus_score) AS lowest_score
FROM insights AS alerts
JOIN insights AS risks
  ON alerts.section = replace(regexp_replace(risks.user_id, '_[^_]*$', ''), '_', '-')
 AND risks.created_at BETWEEN alerts.created_at - INTERVAL 60 SECOND AND alerts.created_at
WHERE alerts.type = 'MENTOR_ALERT'
  AND risks.type = 'STUDENT' AND risks.is_at_risk AND contains(risks.user_id, '_')
GROUP BY ALL
