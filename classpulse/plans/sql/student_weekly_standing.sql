WITH totals AS (
    SELECT user_id, date_trunc('week', timezone('UTC', ts))::DATE AS week_start,
           count(*) AS n, count(*) FILTER (correct) AS c, sum(time_spent)::DOUBLE AS spent
    FROM {{answers}}
    WHERE contains(user_id, '_')
    GROUP BY ALL
), weeks AS (
    SELECT user_id, week_start,
           replace(regexp_replace(user_id, '_[^_]*$', ''), '_', '-') AS section_id, n AS events,
           greatest(20, least(100, trunc(c / n * 70 + least(1, spent / n / 120) * 30)))::INT
               AS focus_score
    FROM totals
)
SELECT *,
       (rank() OVER (PARTITION BY section_id, week_start ORDER BY focus_score DESC))::INT AS rank,
       count(*) OVER (PARTITION BY section_id, week_start) AS class_size,
       focus_score - lag(focus_score) OVER (PARTITION BY user_id ORDER BY week_start)
           AS score_change
FROM weeks
