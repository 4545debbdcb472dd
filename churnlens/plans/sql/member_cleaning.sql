SELECT msno, city,
       CASE WHEN bd BETWEEN 5 AND 100 THEN bd END AS age_cleaned,
       CASE WHEN gender IN ('male', 'female') THEN gender END AS gender_cleaned
FROM members
