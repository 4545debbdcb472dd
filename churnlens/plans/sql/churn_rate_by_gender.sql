SELECT CASE WHEN m.gender IN ('male', 'female') THEN m.gender ELSE 'unknown' END AS gender_group,
       count(*) AS rows, count(*) FILTER (WHERE t.is_churn = 1) AS churners,
       count(*) FILTER (WHERE t.is_churn = 1) / count(*) AS churn_rate
FROM train t LEFT JOIN members m ON t.msno = m.msno
WHERE t.is_churn IS NOT NULL
GROUP BY 1
