SELECT department, section_id, window_start, window_end, mentor_id,
       if(focus_index < 0.3, 'CRITICAL', 'WARNING') AS severity,
       'Section ' || section_id || ' focus index is ' || trunc(focus_index * 100)::INT
           || '% with ' || trend || ' trend.' AS message
FROM {{section_trend}}
WHERE focus_index < 0.4 OR trend = 'DECLINING'
