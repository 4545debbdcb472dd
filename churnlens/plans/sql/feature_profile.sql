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
)
SELECT 'transaction_count' AS feature, count(CASE WHEN NOT isnan(CAST(transaction_count AS DOUBLE)) THEN CAST(transaction_count AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(transaction_count AS DOUBLE)) THEN CAST(transaction_count AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(transaction_count AS DOUBLE)) THEN CAST(transaction_count AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(transaction_count AS DOUBLE)) THEN CAST(transaction_count AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'total_plan_days' AS feature, count(CASE WHEN NOT isnan(CAST(total_plan_days AS DOUBLE)) THEN CAST(total_plan_days AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(total_plan_days AS DOUBLE)) THEN CAST(total_plan_days AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(total_plan_days AS DOUBLE)) THEN CAST(total_plan_days AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(total_plan_days AS DOUBLE)) THEN CAST(total_plan_days AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'total_amount_paid' AS feature, count(CASE WHEN NOT isnan(CAST(total_amount_paid AS DOUBLE)) THEN CAST(total_amount_paid AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(total_amount_paid AS DOUBLE)) THEN CAST(total_amount_paid AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(total_amount_paid AS DOUBLE)) THEN CAST(total_amount_paid AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(total_amount_paid AS DOUBLE)) THEN CAST(total_amount_paid AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'total_songs_completed' AS feature, count(CASE WHEN NOT isnan(CAST(total_songs_completed AS DOUBLE)) THEN CAST(total_songs_completed AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(total_songs_completed AS DOUBLE)) THEN CAST(total_songs_completed AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(total_songs_completed AS DOUBLE)) THEN CAST(total_songs_completed AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(total_songs_completed AS DOUBLE)) THEN CAST(total_songs_completed AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'total_songs_985_completed' AS feature, count(CASE WHEN NOT isnan(CAST(total_songs_985_completed AS DOUBLE)) THEN CAST(total_songs_985_completed AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(total_songs_985_completed AS DOUBLE)) THEN CAST(total_songs_985_completed AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(total_songs_985_completed AS DOUBLE)) THEN CAST(total_songs_985_completed AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(total_songs_985_completed AS DOUBLE)) THEN CAST(total_songs_985_completed AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'total_unique_songs' AS feature, count(CASE WHEN NOT isnan(CAST(total_unique_songs AS DOUBLE)) THEN CAST(total_unique_songs AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(total_unique_songs AS DOUBLE)) THEN CAST(total_unique_songs AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(total_unique_songs AS DOUBLE)) THEN CAST(total_unique_songs AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(total_unique_songs AS DOUBLE)) THEN CAST(total_unique_songs AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'total_secs_played' AS feature, count(CASE WHEN NOT isnan(CAST(total_secs_played AS DOUBLE)) THEN CAST(total_secs_played AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(total_secs_played AS DOUBLE)) THEN CAST(total_secs_played AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(total_secs_played AS DOUBLE)) THEN CAST(total_secs_played AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(total_secs_played AS DOUBLE)) THEN CAST(total_secs_played AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'listening_day_count' AS feature, count(CASE WHEN NOT isnan(CAST(listening_day_count AS DOUBLE)) THEN CAST(listening_day_count AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(listening_day_count AS DOUBLE)) THEN CAST(listening_day_count AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(listening_day_count AS DOUBLE)) THEN CAST(listening_day_count AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(listening_day_count AS DOUBLE)) THEN CAST(listening_day_count AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'age_cleaned' AS feature, count(CASE WHEN NOT isnan(CAST(age_cleaned AS DOUBLE)) THEN CAST(age_cleaned AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(age_cleaned AS DOUBLE)) THEN CAST(age_cleaned AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(age_cleaned AS DOUBLE)) THEN CAST(age_cleaned AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(age_cleaned AS DOUBLE)) THEN CAST(age_cleaned AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'is_male' AS feature, count(CASE WHEN NOT isnan(CAST(is_male AS DOUBLE)) THEN CAST(is_male AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(is_male AS DOUBLE)) THEN CAST(is_male AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(is_male AS DOUBLE)) THEN CAST(is_male AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(is_male AS DOUBLE)) THEN CAST(is_male AS DOUBLE) END) AS mean_value FROM f
UNION ALL
SELECT 'is_female' AS feature, count(CASE WHEN NOT isnan(CAST(is_female AS DOUBLE)) THEN CAST(is_female AS DOUBLE) END) AS non_null, min(CASE WHEN NOT isnan(CAST(is_female AS DOUBLE)) THEN CAST(is_female AS DOUBLE) END) AS min_value, max(CASE WHEN NOT isnan(CAST(is_female AS DOUBLE)) THEN CAST(is_female AS DOUBLE) END) AS max_value, avg(CASE WHEN NOT isnan(CAST(is_female AS DOUBLE)) THEN CAST(is_female AS DOUBLE) END) AS mean_value FROM f
