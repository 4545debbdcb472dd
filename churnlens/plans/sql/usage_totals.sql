SELECT msno,
       CAST(sum(num_100) AS BIGINT) AS total_songs_completed,
       CAST(sum(num_985) AS BIGINT) AS total_songs_985_completed,
       sum(total_secs) AS total_secs_played,
       CAST(sum(num_unq) AS BIGINT) AS total_unique_songs,
       count(date) AS listening_day_count
FROM user_logs
GROUP BY msno
