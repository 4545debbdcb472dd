WITH p AS (
    SELECT msno, count(*) FILTER (WHERE is_cancel = 1) AS cancels
    FROM payment_transactions GROUP BY msno
)
SELECT CASE WHEN p.msno IS NULL THEN 'no_payments'
            WHEN p.cancels > 0 THEN 'cancelled' ELSE 'never_cancelled' END AS history,
       count(*) AS rows, count(*) FILTER (WHERE t.is_churn = 1) AS churners,
       count(*) FILTER (WHERE t.is_churn = 1) / count(*) AS churn_rate
FROM train t LEFT JOIN p ON t.msno = p.msno
WHERE t.is_churn IS NOT NULL
GROUP BY 1
