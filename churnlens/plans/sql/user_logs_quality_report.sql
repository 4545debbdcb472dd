SELECT count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE date < 20150101 OR date > 20170228) AS date_outside_span,
       count(*) FILTER (WHERE total_secs IS NULL) AS null_secs,
       count(*) FILTER (WHERE total_secs < 0) AS negative_secs,
       count(*) FILTER (WHERE total_secs > 86400) AS secs_over_day,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_logs)) AS duplicate_rows
FROM user_logs
