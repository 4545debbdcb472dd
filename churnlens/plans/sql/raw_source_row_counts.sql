SELECT 'train' AS source, count(*) AS row_count, count(DISTINCT msno) AS distinct_ids FROM train
UNION ALL SELECT 'members', count(*), count(DISTINCT msno) FROM members
UNION ALL SELECT 'payment_transactions', count(*), count(DISTINCT msno) FROM payment_transactions
UNION ALL SELECT 'user_logs', count(*), count(DISTINCT msno) FROM user_logs
