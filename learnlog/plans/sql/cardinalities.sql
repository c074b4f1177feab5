{vocab}
, c AS (SELECT col AS "column", CAST(COUNT(*) AS BIGINT) AS classes FROM v GROUP BY col)
SELECT * FROM c UNION ALL SELECT 'total', CAST(SUM(classes) AS BIGINT) FROM c
