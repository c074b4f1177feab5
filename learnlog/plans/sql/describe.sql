WITH a AS (SELECT DISTINCT * FROM answer_log),
n AS (
  SELECT 'user_id' AS c, CAST(user_id AS DOUBLE) AS x FROM a UNION ALL
  SELECT 'answer', CAST(answer AS DOUBLE) FROM a UNION ALL SELECT 'tag', CAST(tag AS DOUBLE) FROM a),
t AS (SELECT 'item_id' AS c, item_id AS v FROM a UNION ALL SELECT 'test_id', test_id FROM a),
tf AS (SELECT c, v, COUNT(*) AS k FROM t WHERE v IS NOT NULL GROUP BY c, v),
tb AS (SELECT c, v, k, ROW_NUMBER() OVER (PARTITION BY c ORDER BY k DESC, v) AS r FROM tf)
SELECT c AS "column", CAST(COUNT(x) AS BIGINT) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max,
       CAST(NULL AS BIGINT) AS "distinct", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS top_count
FROM n GROUP BY c
UNION ALL
SELECT tf.c, CAST(SUM(k) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL, CAST(COUNT(*) AS BIGINT),
       (SELECT v FROM tb WHERE tb.c = tf.c AND r = 1), (SELECT CAST(k AS BIGINT) FROM tb WHERE tb.c = tf.c AND r = 1)
FROM tf GROUP BY tf.c
