SELECT msno,
       count(*) AS payment_rows,
       CAST(sum(plan_list_price) AS BIGINT) AS total_list_price,
       count(*) FILTER (WHERE is_auto_renew = 1) AS auto_renew_rows,
       count(*) FILTER (WHERE is_cancel = 1) AS cancel_rows,
       count(*) FILTER (WHERE actual_amount_paid = 0) AS zero_paid_rows
FROM payment_transactions
GROUP BY msno
