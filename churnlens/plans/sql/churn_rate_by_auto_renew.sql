WITH p AS (
    SELECT msno, count(*) AS n, count(*) FILTER (WHERE is_auto_renew = 1) AS auto
    FROM payment_transactions GROUP BY msno
)
SELECT CASE WHEN p.msno IS NULL THEN 'no_payments'
            WHEN p.auto = p.n THEN 'always'
            WHEN p.auto = 0 THEN 'never' ELSE 'mixed' END AS renewal,
       count(*) AS rows, count(*) FILTER (WHERE t.is_churn = 1) AS churners,
       count(*) FILTER (WHERE t.is_churn = 1) / count(*) AS churn_rate
FROM train t LEFT JOIN p ON t.msno = p.msno
WHERE t.is_churn IS NOT NULL
GROUP BY 1
