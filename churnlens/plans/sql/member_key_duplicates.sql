SELECT msno, count(*) AS records,
       count(DISTINCT {'city': city, 'bd': bd, 'gender': gender}) AS distinct_records
FROM members
GROUP BY msno
HAVING count(*) > 1
