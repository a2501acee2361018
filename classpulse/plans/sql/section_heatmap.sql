SELECT section_id, department,
       (row_number() OVER (PARTITION BY department ORDER BY section_id))::INT AS rank,
       created_at, mentor_id, floor(focus_index * 100 + 0.5)::BIGINT AS focus_percent,
       trend, reasons, high, medium, low
FROM {{latest_sections}}
