WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', timezone('UTC', ts))::DATE AS week
    FROM activity_events
    WHERE user_id IS NOT NULL
), members AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
           unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT AS weeks_later
    FROM members
    GROUP BY cohort_week
)
SELECT cohorts.cohort_week, weeks_later, cohort_size, count(user_id) AS active,
       active / cohort_size AS retention
FROM cohorts
LEFT JOIN members ON members.cohort_week = cohorts.cohort_week
                 AND week = cohorts.cohort_week + 7 * weeks_later
GROUP BY cohorts.cohort_week, weeks_later, cohort_size
