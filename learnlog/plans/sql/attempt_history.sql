{passes}
, q AS (
  SELECT row_id, pos,
         COALESCE(SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id, test_id, attempt ORDER BY ts, row_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS r
  FROM p
)
SELECT row_id, CAST(r AS BIGINT) AS attempt_right, CASE WHEN pos = 0 THEN 0.0 ELSE r / pos END AS attempt_acc FROM q
