WITH a AS (SELECT DISTINCT * FROM answer_log),
g AS (SELECT 'user' AS kind, CAST(COUNT(*) AS DOUBLE) AS n, AVG(answer) AS y FROM a GROUP BY user_id
      UNION ALL SELECT 'tag', COUNT(*), AVG(answer) FROM a WHERE tag IS NOT NULL GROUP BY tag)
SELECT kind, CAST(COUNT(*) AS BIGINT) AS groups,
  CASE WHEN STDDEV_SAMP(n) > 0 AND STDDEV_SAMP(y) > 0 THEN COVAR_SAMP(n, y) / (STDDEV_SAMP(n) * STDDEV_SAMP(y)) END AS r,
  CASE WHEN STDDEV_SAMP(n) > 0 THEN REGR_SLOPE(y, n) END AS slope,
  CASE WHEN STDDEV_SAMP(n) > 0 THEN REGR_INTERCEPT(y, n) END AS intercept
FROM g GROUP BY kind
