WITH newest AS (
    SELECT *, split_part(user_id, '_', 1) AS department
    FROM {{student_focus}}
    QUALIFY window_start = max(window_start) OVER (PARTITION BY user_id)
)
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY focus_score DESC, user_id))::INT
           AS rank,
       user_id, focus_score, window_end
FROM newest
QUALIFY rank <= 5
