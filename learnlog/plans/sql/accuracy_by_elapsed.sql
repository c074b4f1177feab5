WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS sec FROM a),
e AS (SELECT COALESCE(sec - LAG(sec) OVER (PARTITION BY user_id ORDER BY ts, row_id), 0) AS elapsed, answer FROM b),
g AS (SELECT CAST(elapsed AS BIGINT) AS elapsed, CAST(COUNT(*) AS BIGINT) AS rows, AVG(answer) AS accuracy FROM e GROUP BY elapsed HAVING COUNT(*) > 100),
f AS (SELECT CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(elapsed) > 0 THEN REGR_SLOPE(accuracy, CAST(elapsed AS DOUBLE)) END AS slope
      FROM g WHERE elapsed < (SELECT MAX(elapsed) FROM g))
SELECT elapsed, rows, accuracy, slope FROM g, f
