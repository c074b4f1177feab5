{sittings}
, t AS (SELECT row_id, CAST(COALESCE(g, FLOOR(gmean), 0) AS BIGINT) AS t FROM gm)
SELECT row_id, CASE WHEN t > 300 THEN 300 ELSE t END AS time FROM t
