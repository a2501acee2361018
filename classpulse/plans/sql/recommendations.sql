SELECT user_id, insight_id, code, recommendation FROM {{account_advice}}
