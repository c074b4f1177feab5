{elapsed}
, r AS (SELECT AVG(elapsed) AS mu, STDDEV_POP(elapsed) AS sd FROM ea)
SELECT row_id, elapsed, CASE WHEN sd = 0 THEN 0.0 ELSE (elapsed - mu) / sd END AS z FROM es, r
