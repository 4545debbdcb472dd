WITH t AS (SELECT msno, count(*) AS train_rows FROM train GROUP BY msno),
     m AS (SELECT msno, count(*) AS member_rows FROM members GROUP BY msno)
SELECT t.msno, t.train_rows, t.train_rows * m.member_rows AS feature_rows
FROM t JOIN m ON t.msno = m.msno
WHERE m.member_rows > 1
