SELECT gender, count(*) AS rows,
       coalesce(gender IN ('male', 'female'), false) AS gender_kept,
       count(*) FILTER (WHERE bd BETWEEN 5 AND 100) AS age_kept_rows,
       count(*) FILTER (WHERE NOT coalesce(bd BETWEEN 5 AND 100, false)) AS age_cleared_rows
FROM members
GROUP BY gender
