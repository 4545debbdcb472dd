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
SELECT 'transaction_count' AS feature, count(*) FILTER (WHERE transaction_count IS NULL) AS missing_rows, count(*) FILTER (WHERE (transaction_count IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'total_plan_days' AS feature, count(*) FILTER (WHERE total_plan_days IS NULL) AS missing_rows, count(*) FILTER (WHERE (total_plan_days IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'total_amount_paid' AS feature, count(*) FILTER (WHERE total_amount_paid IS NULL) AS missing_rows, count(*) FILTER (WHERE (total_amount_paid IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'total_songs_completed' AS feature, count(*) FILTER (WHERE total_songs_completed IS NULL) AS missing_rows, count(*) FILTER (WHERE (total_songs_completed IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'total_songs_985_completed' AS feature, count(*) FILTER (WHERE total_songs_985_completed IS NULL) AS missing_rows, count(*) FILTER (WHERE (total_songs_985_completed IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'total_unique_songs' AS feature, count(*) FILTER (WHERE total_unique_songs IS NULL) AS missing_rows, count(*) FILTER (WHERE (total_unique_songs IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'total_secs_played' AS feature, count(*) FILTER (WHERE total_secs_played IS NULL OR isnan(total_secs_played)) AS missing_rows, count(*) FILTER (WHERE (total_secs_played IS NULL OR isnan(total_secs_played)) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'listening_day_count' AS feature, count(*) FILTER (WHERE listening_day_count IS NULL) AS missing_rows, count(*) FILTER (WHERE (listening_day_count IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'age_cleaned' AS feature, count(*) FILTER (WHERE age_cleaned IS NULL) AS missing_rows, count(*) FILTER (WHERE (age_cleaned IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'is_male' AS feature, count(*) FILTER (WHERE is_male IS NULL) AS missing_rows, count(*) FILTER (WHERE (is_male IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'is_female' AS feature, count(*) FILTER (WHERE is_female IS NULL) AS missing_rows, count(*) FILTER (WHERE (is_female IS NULL) AND is_churn = 1) AS missing_positives FROM f
UNION ALL
SELECT 'any', count(*) FILTER (WHERE NOT (transaction_count IS NOT NULL AND total_plan_days IS NOT NULL AND total_amount_paid IS NOT NULL AND total_songs_completed IS NOT NULL AND total_songs_985_completed IS NOT NULL AND total_unique_songs IS NOT NULL AND total_secs_played IS NOT NULL AND NOT isnan(total_secs_played) AND listening_day_count IS NOT NULL AND age_cleaned IS NOT NULL AND is_male IS NOT NULL AND is_female IS NOT NULL)), count(*) FILTER (WHERE (NOT (transaction_count IS NOT NULL AND total_plan_days IS NOT NULL AND total_amount_paid IS NOT NULL AND total_songs_completed IS NOT NULL AND total_songs_985_completed IS NOT NULL AND total_unique_songs IS NOT NULL AND total_secs_played IS NOT NULL AND NOT isnan(total_secs_played) AND listening_day_count IS NOT NULL AND age_cleaned IS NOT NULL AND is_male IS NOT NULL AND is_female IS NOT NULL)) AND is_churn = 1) FROM f
