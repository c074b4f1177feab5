WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (
  SELECT row_id,
         ROW_NUMBER() OVER w - 1 AS k,
         SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS kr
  FROM a WINDOW w AS (PARTITION BY user_id, test_id ORDER BY ts, row_id)
)
SELECT row_id, CAST(k AS BIGINT) AS k, CAST(CASE WHEN k > 0 THEN kr END AS BIGINT) AS k_right,
       CASE WHEN k > 0 THEN kr / k END AS k_acc
FROM b
