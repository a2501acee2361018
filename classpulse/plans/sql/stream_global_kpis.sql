SELECT as_of, (SELECT count(*) FROM insights) AS rows_seen, * EXCLUDE (as_of)
FROM {{global_kpis}}
