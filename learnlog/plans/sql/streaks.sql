{passes}
, q AS (
  SELECT row_id, pos,
         MAX(CASE WHEN answer = 0 THEN pos END) OVER w AS lw,
         MAX(CASE WHEN answer = 1 THEN pos END) OVER w AS lr
  FROM p WINDOW w AS (PARTITION BY user_id, test_id, attempt ORDER BY ts, row_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, CAST(pos - 1 - COALESCE(lw, -1) AS BIGINT) AS right_run,
       CAST(pos - 1 - COALESCE(lr, -1) AS BIGINT) AS wrong_run FROM q
