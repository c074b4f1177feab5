WITH a AS (SELECT DISTINCT * FROM answer_log),
m AS (SELECT item_id, AVG(answer) AS m FROM a GROUP BY item_id),
b AS (SELECT a.row_id, m.m,
        CAST(SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE)
        / NULLIF(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, row_id) - 1, 0) AS acc
      FROM a JOIN m ON a.item_id = m.item_id),
e AS (SELECT CAST(i AS INTEGER) AS i, CAST(i AS DOUBLE) * CAST(0.05 AS DOUBLE) AS edge FROM range(1, 20) t(i))
SELECT row_id,
  COALESCE((SELECT MIN(i) FROM e WHERE b.m < e.edge), 20) AS item_bucket,
  COALESCE((SELECT MIN(i) FROM e WHERE b.acc < e.edge), 20) AS acc_bucket
FROM b
