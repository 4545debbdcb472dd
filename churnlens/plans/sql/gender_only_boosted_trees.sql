WITH p AS (
    SELECT msno, count(transaction_date) AS transaction_count,
           CAST(sum(payment_plan_days) AS BIGINT) AS total_plan_days,
           CAST(sum(actual_amount_paid) AS BIGINT) AS total_amount_paid
    FROM payment_transactions GROUP BY msno
), u AS (
    SELECT msno, CAST(sum(num_100) AS BIGINT) AS total_songs_completed,
           CAST(sum(num_985) AS BIGINT) AS total_songs_985_completed,
           sum(total_secs) AS total_secs_played,
           CAST(sum(num_unq) AS BIGINT) AS total_unique_songs,
           count(date) AS listening_day_count
    FROM user_logs GROUP BY msno
),
f AS (
SELECT t.msno, t.is_churn,
       p.transaction_count, p.total_plan_days, p.total_amount_paid,
       u.total_songs_completed, u.total_songs_985_completed, u.total_secs_played,
       u.total_unique_songs, u.listening_day_count,
       CASE WHEN m.bd BETWEEN 5 AND 100 THEN m.bd END AS age_cleaned,
       CASE WHEN m.gender = 'male' THEN 1 ELSE 0 END AS is_male,
       CASE WHEN m.gender = 'female' THEN 1 ELSE 0 END AS is_female
FROM train t
LEFT JOIN p ON t.msno = p.msno
LEFT JOIN u ON t.msno = u.msno
LEFT JOIN members m ON t.msno = m.msno
),
l AS (SELECT * FROM f WHERE is_churn IS NOT NULL),
r AS (SELECT CAST(count(*) FILTER (WHERE is_churn = 0) AS DOUBLE) / count(*) FILTER (WHERE is_churn = 1) AS ratio FROM l),
d AS (
    SELECT is_male, is_female, 2 * is_churn - 1 AS y, CASE WHEN is_churn = 1 THEN ratio ELSE 1 END AS w
    FROM l CROSS JOIN r
),
a AS (SELECT *, sum(w * y) OVER p / sum(w) OVER p AS f1 FROM d WINDOW p AS (PARTITION BY is_male, is_female)),
m AS (
    SELECT is_male, is_female, min(f1) + 0.1 * sum(w * 4 * y / (1 + exp(2 * y * f1))) / sum(w) AS margin
    FROM a GROUP BY is_male, is_female
)
SELECT is_male, is_female, margin, 1 / (1 + exp(-2 * margin)) AS probability,
       CASE WHEN margin > 0 THEN 1 ELSE 0 END AS churn_prediction
FROM m
