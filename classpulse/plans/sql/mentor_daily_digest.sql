WITH sections AS (
    SELECT mentor_id, timezone('UTC', created_at)::DATE AS day, section,
           count(*) AS n, count(*) FILTER (severity = 'CRITICAL') AS urgent
    FROM insights
    WHERE type = 'MENTOR_ALERT' AND mentor_id IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT user_id, timezone('UTC', created_at)::DATE AS day,
           replace(regexp_replace(user_id, '_[^_]*$', ''), '_', '-') AS section
    FROM insights
    WHERE type = 'STUDENT' AND is_at_risk AND contains(user_id, '_')
), students AS (
    SELECT mentor_id, day, count(DISTINCT user_id) AS at_risk_students
    FROM sections LEFT JOIN risks USING (day, section)
    GROUP BY ALL
)
SELECT mentor_id, day, sum(n)::BIGINT AS alerts, sum(urgent)::BIGINT AS critical,
       count(section) AS sections,
       first(section ORDER BY urgent DESC, n DESC, section) FILTER (section IS NOT NULL)
           AS worst_section,
       at_risk_students
FROM sections JOIN students USING (mentor_id, day)
GROUP BY ALL
