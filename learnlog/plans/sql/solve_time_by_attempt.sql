{passes}
, g AS (SELECT *, CAST(LEAD(sec) OVER (PARTITION BY user_id, test_id, attempt ORDER BY ts, row_id) - sec AS DOUBLE) AS g FROM p)
SELECT row_id, COALESCE(g, AVG(g) OVER (PARTITION BY user_id, test_id, attempt)) AS time FROM g
