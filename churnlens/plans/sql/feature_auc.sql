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
c AS (SELECT * FROM f WHERE transaction_count IS NOT NULL AND total_plan_days IS NOT NULL AND total_amount_paid IS NOT NULL AND total_songs_completed IS NOT NULL AND total_songs_985_completed IS NOT NULL AND total_unique_songs IS NOT NULL AND total_secs_played IS NOT NULL AND NOT isnan(total_secs_played) AND listening_day_count IS NOT NULL AND age_cleaned IS NOT NULL AND is_male IS NOT NULL AND is_female IS NOT NULL AND is_churn IS NOT NULL),
l AS (
    SELECT 'transaction_count' AS feature, CAST(transaction_count AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'total_plan_days' AS feature, CAST(total_plan_days AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'total_amount_paid' AS feature, CAST(total_amount_paid AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'total_songs_completed' AS feature, CAST(total_songs_completed AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'total_songs_985_completed' AS feature, CAST(total_songs_985_completed AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'total_unique_songs' AS feature, CAST(total_unique_songs AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'total_secs_played' AS feature, CAST(total_secs_played AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'listening_day_count' AS feature, CAST(listening_day_count AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'age_cleaned' AS feature, CAST(age_cleaned AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'is_male' AS feature, CAST(is_male AS DOUBLE) AS value, is_churn FROM c
    UNION ALL SELECT 'is_female' AS feature, CAST(is_female AS DOUBLE) AS value, is_churn FROM c
),
g AS (
    SELECT feature, value, count(*) FILTER (WHERE is_churn = 1) AS p, count(*) FILTER (WHERE is_churn = 0) AS n
    FROM l GROUP BY feature, value
),
b AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM g
)
SELECT feature,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc,
       CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives
FROM b GROUP BY feature
