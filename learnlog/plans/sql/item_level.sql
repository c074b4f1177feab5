WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS sec FROM a),
g AS (SELECT *, CAST(LEAD(sec) OVER (PARTITION BY user_id ORDER BY ts, row_id) - sec AS DOUBLE) AS g0 FROM b),
c AS (SELECT *, CASE WHEN g0 > 300 THEN 300.0 ELSE g0 END AS g FROM g),
t AS (SELECT *, COALESCE(g, AVG(g) OVER (PARTITION BY user_id)) AS time FROM c),
s AS (SELECT item_id, COUNT(*) AS rows, SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) AS r,
             SUM(CASE WHEN answer = 0 THEN 1 ELSE 0 END) AS w, SUM(CASE WHEN time >= 300 THEN 1 ELSE 0 END) AS slow
      FROM t GROUP BY item_id)
SELECT item_id, CAST(rows AS BIGINT) AS rows, CAST(r AS BIGINT) AS "right", CAST(w AS BIGINT) AS wrong, CAST(slow AS BIGINT) AS slow,
       CASE WHEN rows <> slow THEN (r - w) / (rows - slow) * 100.0 END AS level FROM s
