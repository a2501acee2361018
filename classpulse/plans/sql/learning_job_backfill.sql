SELECT *, window_end AS created_at FROM {{learning_insights}}
