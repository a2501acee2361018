SELECT * FROM {{learning_summary}}
