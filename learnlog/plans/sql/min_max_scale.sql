{elapsed}
, r AS (SELECT MIN(elapsed) AS lo, MAX(elapsed) AS hi FROM ea)
SELECT row_id, elapsed, CASE WHEN hi = lo THEN 0.0 ELSE (elapsed - lo) / (hi - lo) END AS scaled FROM es, r
