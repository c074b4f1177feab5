{passes}
, g AS (SELECT *, CAST(LEAD(sec) OVER (PARTITION BY user_id, test_id, attempt ORDER BY ts, row_id) - sec AS DOUBLE) AS g FROM p),
t AS (SELECT *, COALESCE(g, AVG(g) OVER (PARTITION BY user_id, test_id, attempt)) AS time FROM g),
pa AS (SELECT user_id, test_id, attempt, COUNT(*) AS rows, SUM(time) AS duration FROM t GROUP BY user_id, test_id, attempt)
