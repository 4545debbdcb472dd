WITH u AS (SELECT msno, count(date) AS days FROM user_logs GROUP BY msno)
SELECT CASE WHEN u.days IS NULL THEN 'none'
            WHEN u.days < 10 THEN '0-9'
            WHEN u.days < 50 THEN '10-49'
            WHEN u.days < 100 THEN '50-99' ELSE '100+' END AS band,
       count(*) AS rows, count(*) FILTER (WHERE t.is_churn = 1) AS churners,
       count(*) FILTER (WHERE t.is_churn = 1) / count(*) AS churn_rate
FROM train t LEFT JOIN u ON t.msno = u.msno
WHERE t.is_churn IS NOT NULL
GROUP BY 1
