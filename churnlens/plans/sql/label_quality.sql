WITH per_id AS (
    SELECT msno, count(*) AS n,
           count(*) FILTER (WHERE is_churn = 1) AS pos,
           count(*) FILTER (WHERE is_churn = 0) AS neg
    FROM train GROUP BY msno
)
SELECT (SELECT count(*) FROM train) AS label_rows,
       (SELECT count(*) FROM per_id) AS distinct_ids,
       (SELECT count(*) FROM train WHERE is_churn IS NULL) AS null_labels,
       (SELECT count(*) FROM per_id WHERE n > 1) AS repeated_ids,
       (SELECT count(*) FROM per_id WHERE pos > 0 AND neg > 0) AS conflicting_ids,
       (SELECT count(*) FROM train WHERE is_churn = 1) AS positive_rows,
       (SELECT count(*) FROM train WHERE is_churn = 0) AS negative_rows
