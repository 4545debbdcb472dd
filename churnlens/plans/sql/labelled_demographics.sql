SELECT t.msno, t.is_churn,
       CASE WHEN m.bd BETWEEN 5 AND 100 THEN m.bd END AS age_cleaned,
       CASE WHEN m.gender = 'male' THEN 1 ELSE 0 END AS is_male,
       CASE WHEN m.gender = 'female' THEN 1 ELSE 0 END AS is_female
FROM train t LEFT JOIN members m ON t.msno = m.msno
