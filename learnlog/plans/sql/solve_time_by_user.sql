WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS sec FROM a),
g AS (SELECT *, CAST(LEAD(sec) OVER (PARTITION BY user_id ORDER BY ts, row_id) - sec AS DOUBLE) AS g0 FROM b),
c AS (SELECT *, CASE WHEN g0 > 300 THEN 300.0 ELSE g0 END AS g FROM g)
SELECT row_id, COALESCE(g, AVG(g) OVER (PARTITION BY user_id)) AS time FROM c
