WITH messages AS MATERIALIZED (
    SELECT source || seq AS seq, source, ts, value, count(*) OVER (PARTITION BY source) AS total
    FROM {{raw_messages}}
    WHERE try(json_type(value)) = 'OBJECT'
)
SELECT source, name AS member,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(*) / max(total) AS share,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM messages JOIN {{json_members}} USING (seq)
GROUP BY ALL
