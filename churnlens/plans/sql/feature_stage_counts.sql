SELECT 'labels' AS stage, (SELECT count(*) FROM train) AS row_count
UNION ALL SELECT 'payment_totals', (SELECT count(DISTINCT msno) FROM payment_transactions)
UNION ALL SELECT 'usage_totals', (SELECT count(DISTINCT msno) FROM user_logs)
UNION ALL SELECT 'after_payments', (SELECT count(*) FROM train)
UNION ALL SELECT 'after_usage', (SELECT count(*) FROM train)
UNION ALL SELECT 'after_members',
    (SELECT count(*) FROM train t LEFT JOIN members m ON t.msno = m.msno)
