SELECT source, seq, ts,
       CASE WHEN value IS NULL OR regexp_full_match(value, '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(value) THEN 'invalid_json'
            WHEN json_type(value) != 'OBJECT' THEN 'not_object'
            WHEN source = 'activity_messages' AND NOT list_contains(json_keys(value), 'user_id')
                THEN 'missing_user_id'
       END AS reason,
       value
FROM {{raw_messages}}
WHERE reason IS NOT NULL
