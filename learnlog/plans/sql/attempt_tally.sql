{passes}
, q AS (
  SELECT row_id, pos,
         COALESCE(SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w, 0) AS r,
         COALESCE(SUM(CASE WHEN answer = 0 THEN 1 ELSE 0 END) OVER w, 0) AS wr
  FROM p WINDOW w AS (PARTITION BY user_id, test_id, attempt ORDER BY ts, row_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, CAST(r AS BIGINT) AS "right", CAST(wr AS BIGINT) AS wrong, r / (pos + 1) AS rate FROM q
