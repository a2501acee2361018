WITH students AS (
    SELECT department, department || '-' || year || '-' || section AS section_id, window_start,
           (200 * count(*) FILTER (correct) + count(*)) // (2 * count(*)) AS accuracy
    FROM {{answers}}
    GROUP BY department, year, section, window_start, user_id
)
SELECT department, section_id, window_start, count(*) AS students,
       count(*) FILTER (accuracy >= 70) AS high,
       count(*) FILTER (accuracy BETWEEN 40 AND 69) AS medium,
       count(*) FILTER (accuracy < 40) AS low
FROM students
GROUP BY ALL
