SELECT * REPLACE (if(type = 'MENTOR_ALERT', NULL, section_id) AS section_id,
                  coalesce(reasons, '') AS reasons),
       if(type = 'MENTOR_ALERT', section_id, NULL) AS section
FROM {{focus_results}}
