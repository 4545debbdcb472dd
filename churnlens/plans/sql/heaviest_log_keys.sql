SELECT CAST(row_number() OVER (ORDER BY log_rows DESC, msno) AS INTEGER) AS rank,
       msno, log_rows, log_rows / (SELECT count(*) FROM user_logs) AS share
FROM (SELECT msno, count(*) AS log_rows FROM user_logs GROUP BY msno)
QUALIFY rank <= 10
