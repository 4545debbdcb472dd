SELECT count(*) AS rows,
       count(*) FILTER (WHERE transaction_date IS NULL) AS null_transaction_date,
       count(*) FILTER (WHERE actual_amount_paid = 0) AS zero_paid,
       count(*) FILTER (WHERE actual_amount_paid > plan_list_price) AS paid_above_list,
       count(*) FILTER (WHERE membership_expire_date < transaction_date) AS expire_before_payment,
       count(*) FILTER (WHERE is_cancel = 1) AS cancel_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transactions)) AS duplicate_rows
FROM payment_transactions
