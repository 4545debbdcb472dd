SELECT 'members' AS source,
       count(DISTINCT msno) FILTER (WHERE msno NOT IN (SELECT msno FROM train)) AS unlabelled_ids,
       count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM train)) AS unlabelled_rows,
       count(*) AS total_rows
FROM members
UNION ALL
SELECT 'payment_transactions',
       count(DISTINCT msno) FILTER (WHERE msno NOT IN (SELECT msno FROM train)),
       count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM train)),
       count(*)
FROM payment_transactions
UNION ALL
SELECT 'user_logs',
       count(DISTINCT msno) FILTER (WHERE msno NOT IN (SELECT msno FROM train)),
       count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM train)),
       count(*)
FROM user_logs
