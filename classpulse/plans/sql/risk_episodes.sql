WITH results AS (
    SELECT *, count(*) FILTER (is_at_risk IS NOT TRUE) OVER history AS run,
           lead(created_at) OVER history AS next_at
    FROM insights
    WHERE type = 'STUDENT' AND user_id IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY created_at, insight_id)
)
SELECT user_id, first(insight_id ORDER BY created_at, insight_id) AS first_insight_id,
       min(created_at) AS started_at, max(created_at) AS last_flagged_at,
       count(*) AS flagged_rows, min(focus_score) AS lowest_score,
       last(next_at ORDER BY created_at, insight_id) AS recovered_at
FROM results
WHERE is_at_risk
GROUP BY user_id, run
