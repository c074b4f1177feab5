WITH a AS (SELECT DISTINCT * FROM answer_log),
m AS (SELECT item_id, AVG(answer) AS m FROM a GROUP BY item_id),
b AS (SELECT a.*, CASE WHEN answer = 1 THEN (1 - m) / 4 WHEN answer = 0 THEN -m / 8 ELSE 0 END AS step
      FROM a JOIN m ON a.item_id = m.item_id)
SELECT row_id, COALESCE(SUM(step) OVER (PARTITION BY user_id ORDER BY ts, row_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS score FROM b
