WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS sec FROM a),
g AS (SELECT *, CAST(LEAD(sec) OVER (PARTITION BY user_id, test_id ORDER BY ts, row_id) - sec AS DOUBLE) AS g FROM b)
SELECT row_id, COALESCE(g, AVG(g) OVER (PARTITION BY user_id, test_id)) AS time FROM g
