SELECT section_id, user_id,
       contains(user_id, '_')
           AND regexp_replace(user_id, '_[^_]*$', '') = replace(section_id, '-', '_') AS own_section
FROM (SELECT DISTINCT section_id FROM insights WHERE type = 'SECTION_ANALYTICS')
JOIN (SELECT DISTINCT user_id FROM insights WHERE type = 'STUDENT')
  ON starts_with(user_id, replace(section_id, '-', '_'))
WHERE section_id != ''
