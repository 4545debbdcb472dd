SELECT CAST(transaction_date // 100 AS INTEGER) AS month, count(*) AS payments,
       count(DISTINCT msno) AS subscribers,
       CAST(sum(actual_amount_paid) AS BIGINT) AS amount_paid,
       count(*) FILTER (WHERE is_cancel = 1) AS cancels
FROM payment_transactions
WHERE transaction_date IS NOT NULL
GROUP BY 1
