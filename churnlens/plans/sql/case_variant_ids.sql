WITH ids AS (SELECT DISTINCT msno FROM members)
SELECT a.msno AS msno_a, b.msno AS msno_b
FROM ids a JOIN ids b ON lower(a.msno) = lower(b.msno) AND a.msno < b.msno
