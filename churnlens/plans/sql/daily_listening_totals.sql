SELECT date, count(*) AS log_rows, count(DISTINCT msno) AS subscribers,
       sum(total_secs) AS total_secs, CAST(sum(num_100) AS BIGINT) AS songs_completed
FROM user_logs
WHERE date IS NOT NULL
GROUP BY date
