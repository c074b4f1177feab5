WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (
  SELECT row_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, row_id) AS i,
    AVG(answer) OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN 69 PRECEDING AND CURRENT ROW) AS a70,
    AVG(answer) OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS a100,
    AVG(answer) OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS a120
  FROM a
)
SELECT row_id, CASE WHEN i >= 70 THEN a70 END AS acc_70, CASE WHEN i >= 100 THEN a100 END AS acc_100,
       CASE WHEN i >= 120 THEN a120 END AS acc_120 FROM b
