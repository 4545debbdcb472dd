WITH ids AS (SELECT msno, bool_or(is_churn = 1) AS churned FROM train GROUP BY msno)
SELECT msno IN (SELECT msno FROM members) AS has_member,
       msno IN (SELECT msno FROM payment_transactions) AS has_payments,
       msno IN (SELECT msno FROM user_logs) AS has_usage,
       count(*) AS subscribers,
       count(*) FILTER (WHERE churned) AS churners
FROM ids
GROUP BY 1, 2, 3
