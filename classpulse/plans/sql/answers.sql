-- Every answer with its defaults and its 10-second window.
SELECT seq, ts,
       coalesce(user_id, 'unknown') AS user_id,
       coalesce(department, 'UNKNOWN') AS department,
       coalesce(year, 1) AS year,
       coalesce(section, 'A') AS section,
       coalesce(mentor_id, 'unknown') AS mentor_id,
       coalesce(time_spent, 0) AS time_spent,
       coalesce(correct, false) AS correct,
       time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end
FROM focus_events
