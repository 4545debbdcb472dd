SELECT CAST(floor(CASE WHEN m.bd BETWEEN 5 AND 100 THEN m.bd END / 10) * 10 AS INTEGER) AS age_band,
       count(*) AS rows, count(*) FILTER (WHERE t.is_churn = 1) AS churners,
       count(*) FILTER (WHERE t.is_churn = 1) / count(*) AS churn_rate
FROM train t LEFT JOIN members m ON t.msno = m.msno
WHERE t.is_churn IS NOT NULL
GROUP BY 1
