SELECT msno,
       count(transaction_date) AS transaction_count,
       CAST(sum(payment_plan_days) AS BIGINT) AS total_plan_days,
       CAST(sum(actual_amount_paid) AS BIGINT) AS total_amount_paid
FROM payment_transactions
GROUP BY msno
