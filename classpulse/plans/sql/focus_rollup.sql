WITH totals AS (
    SELECT day, department, year, section, count(*) AS events,
           count(DISTINCT user_id) AS students, count(*) FILTER (correct) / count(*) AS accuracy,
           sum(time_spent)::DOUBLE AS spent,
           CASE grouping(department, year, section) WHEN 0 THEN 'section' WHEN 1 THEN 'year'
                WHEN 3 THEN 'department' ELSE 'college' END AS level
    FROM (SELECT *, timezone('UTC', ts)::DATE AS day FROM {{answers}})
    GROUP BY day, ROLLUP (department, year, section)
)
SELECT day, level, department, year, section, events, students, accuracy,
       greatest(20, least(100, trunc(accuracy * 70 + least(1, spent / events / 120) * 30)))::INT
           AS focus_score
FROM totals
