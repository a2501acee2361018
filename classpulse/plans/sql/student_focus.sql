WITH totals AS (
    SELECT user_id, window_start, window_end,
           count(*) AS n, count(*) FILTER (correct) AS c, sum(time_spent)::DOUBLE AS spent
    FROM {{answers}}
    GROUP BY ALL
)
SELECT user_id, window_start, window_end, n AS events,
       ((200 * c + n) // (2 * n)) / 100 AS accuracy,
       greatest(20, least(100, trunc(c / n * 70 + least(1, spent / n / 120) * 30)))::INT
           AS focus_score,
       CASE WHEN focus_score >= 70 THEN 'HIGH_FOCUS'
            WHEN focus_score >= 40 THEN 'MEDIUM_FOCUS'
            ELSE 'LOW_FOCUS' END AS status
FROM totals
