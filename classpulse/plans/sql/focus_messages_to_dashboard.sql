WITH insights AS MATERIALIZED (
    SELECT 0 AS insight_id, window_end AS created_at, * FROM {{focus_job_stream}}
)
SELECT as_of,
       (SELECT count(*) FROM insights WHERE type = 'STUDENT') AS student_rows,
       (SELECT count(*) FROM insights WHERE type = 'SECTION_ANALYTICS') AS section_rows,
       (SELECT count(*) FROM insights WHERE type = 'DEPARTMENT_ANALYTICS') AS department_rows,
       (SELECT count(*) FROM insights WHERE type = 'MENTOR_ALERT') AS alert_rows,
       total_active, global_focus_index, at_risk_count,
       (SELECT department FROM {{top_department}}) AS top_department
FROM {{global_kpis}}
