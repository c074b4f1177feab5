{sittings}
, t AS (SELECT *, CAST(COALESCE(g, gmean, 0) AS DOUBLE) AS t FROM gm)
SELECT row_id, t,
  SUM(t) OVER (PARTITION BY user_id, sitting ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock,
  AVG(t) OVER (PARTITION BY user_id, sitting ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_mean,
  SUM(t) OVER (PARTITION BY user_id, sitting) AS sitting_total
FROM t
