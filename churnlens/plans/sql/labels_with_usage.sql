SELECT t.msno, t.is_churn, p.transaction_count, p.total_plan_days, p.total_amount_paid,
       u.total_songs_completed, u.total_songs_985_completed, u.total_secs_played,
       u.total_unique_songs, u.listening_day_count
FROM train t
LEFT JOIN (
    SELECT msno, count(transaction_date) AS transaction_count,
           CAST(sum(payment_plan_days) AS BIGINT) AS total_plan_days,
           CAST(sum(actual_amount_paid) AS BIGINT) AS total_amount_paid
    FROM payment_transactions GROUP BY msno
) p ON t.msno = p.msno
LEFT JOIN (
    SELECT msno, CAST(sum(num_100) AS BIGINT) AS total_songs_completed,
           CAST(sum(num_985) AS BIGINT) AS total_songs_985_completed,
           sum(total_secs) AS total_secs_played,
           CAST(sum(num_unq) AS BIGINT) AS total_unique_songs,
           count(date) AS listening_day_count
    FROM user_logs GROUP BY msno
) u ON t.msno = u.msno
