WITH p AS (
    SELECT msno, count(*) AS n, regexp_replace(msno, '^\s+|\s+$', '', 'g') AS trimmed
    FROM payment_transactions GROUP BY msno
), u AS (
    SELECT msno, count(*) AS n, regexp_replace(msno, '^\s+|\s+$', '', 'g') AS trimmed
    FROM user_logs GROUP BY msno
)
SELECT 'payment_transactions' AS source,
       coalesce(CAST(sum(n) AS BIGINT), 0) AS padded_rows,
       count(*) AS padded_ids,
       count(*) FILTER (WHERE trimmed IN (SELECT msno FROM members)) AS padded_ids_matching_member
FROM p WHERE trimmed <> msno
UNION ALL
SELECT 'user_logs', coalesce(CAST(sum(n) AS BIGINT), 0), count(*),
       count(*) FILTER (WHERE trimmed IN (SELECT msno FROM members))
FROM u WHERE trimmed <> msno
