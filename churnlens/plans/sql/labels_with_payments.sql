SELECT t.msno, t.is_churn, p.transaction_count, p.total_plan_days, p.total_amount_paid
FROM train t
LEFT JOIN (
    SELECT msno, count(transaction_date) AS transaction_count,
           CAST(sum(payment_plan_days) AS BIGINT) AS total_plan_days,
           CAST(sum(actual_amount_paid) AS BIGINT) AS total_amount_paid
    FROM payment_transactions GROUP BY msno
) p ON t.msno = p.msno
