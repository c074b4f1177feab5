{users}
, n AS (SELECT COUNT(*) AS n FROM u),
r AS (SELECT 'rows' AS metric, ROW_NUMBER() OVER (ORDER BY rows, user_id) - 1 AS rank, user_id, CAST(rows AS DOUBLE) AS value FROM u
      UNION ALL SELECT 'accuracy', ROW_NUMBER() OVER (ORDER BY x, user_id) - 1, user_id, x FROM u)
SELECT metric, CAST(rank AS BIGINT) AS rank, user_id, value FROM r, n WHERE rank BETWEEN n // 2 - 5 AND n // 2 + 4
