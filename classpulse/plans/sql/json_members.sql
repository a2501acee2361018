-- Each top-level member of the JSON objects in `messages`, and what it is as each column type.
WITH names AS (
    SELECT seq, value AS object, unnest(try(json_keys(value))) AS name
    FROM messages
    WHERE try(json_type(value)) = 'OBJECT'
), parts AS (
    SELECT seq, name, object -> ('/' || replace(replace(name, '~', '~0'), '/', '~1')) AS part
    FROM names
)
SELECT seq, name, coalesce(json_type(part), 'NULL') AS kind, (part ->> '$') AS raw,
       if(kind IN ('OBJECT', 'ARRAY'), '', coalesce(raw, 'null')) AS text,
       if(regexp_full_match(raw, '-?\d+(\.\d+)?'), raw, NULL)::DOUBLE AS number,
       coalesce(try_cast(trunc(number) AS BIGINT), if(part::VARCHAR = 'true', 1, 0)) AS whole,
       text = 'true' OR (kind IN ('BIGINT', 'UBIGINT') AND whole != 0) AS flag
FROM parts
