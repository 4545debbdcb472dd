SELECT CAST(row_number() OVER (ORDER BY total_secs_played DESC, msno) AS INTEGER) AS rank,
       msno, total_secs_played
FROM (SELECT msno, sum(total_secs) AS total_secs_played FROM user_logs GROUP BY msno)
WHERE total_secs_played IS NOT NULL
QUALIFY rank <= 100
