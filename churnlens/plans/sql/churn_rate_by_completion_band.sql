WITH u AS (
    SELECT msno,
           sum(coalesce(num_25, 0) + coalesce(num_50, 0) + coalesce(num_75, 0)
               + coalesce(num_985, 0) + coalesce(num_100, 0)) AS played,
           sum(coalesce(num_100, 0)) AS completed
    FROM user_logs GROUP BY msno
)
SELECT CASE WHEN u.played IS NULL THEN 'no_logs'
            WHEN u.played = 0 THEN 'no_plays'
            WHEN u.completed / u.played < 0.25 THEN '0-25%'
            WHEN u.completed / u.played < 0.5 THEN '25-50%'
            WHEN u.completed / u.played < 0.75 THEN '50-75%'
            ELSE '75-100%' END AS completion_band,
       count(*) AS rows, count(*) FILTER (WHERE t.is_churn = 1) AS churners,
       count(*) FILTER (WHERE t.is_churn = 1) / count(*) AS churn_rate
FROM train t LEFT JOIN u ON t.msno = u.msno
WHERE t.is_churn IS NOT NULL
GROUP BY 1
