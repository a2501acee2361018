SELECT (row_number() OVER (ORDER BY focus_score DESC NULLS LAST, user_id))::INT AS rank,
       user_id, split_part(user_id, '_', 1) AS department, focus_score
FROM {{latest_students}}
QUALIFY rank <= 5
