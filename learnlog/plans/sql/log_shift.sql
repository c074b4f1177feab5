WITH l AS (SELECT DISTINCT 'train' AS side, * FROM answer_log UNION ALL SELECT DISTINCT 'score', * FROM scoring_log),
e AS (SELECT *, COALESCE(CAST(epoch(date_trunc('second', ts)) AS BIGINT) - LAG(CAST(epoch(date_trunc('second', ts)) AS BIGINT)) OVER (PARTITION BY side, user_id ORDER BY ts, row_id), 0) AS elapsed FROM l),
u AS (SELECT side, user_id, COUNT(*) AS n, AVG(answer) FILTER (answer IN (0, 1)) AS accuracy FROM l GROUP BY side, user_id),
num AS (SELECT 'rows' AS measure, side, CAST(n AS DOUBLE) AS x FROM u UNION ALL
        SELECT 'accuracy', side, accuracy FROM u WHERE accuracy IS NOT NULL UNION ALL SELECT 'elapsed', side, elapsed FROM e),
cat AS (SELECT 'item' AS measure, side, item_id AS x FROM l UNION ALL SELECT 'test', side, test_id FROM l UNION ALL
        SELECT 'tag', side, CAST(tag AS VARCHAR) FROM l WHERE tag IS NOT NULL UNION ALL SELECT 'category', side, substr(test_id, 3, 1) FROM l),
nv AS (SELECT measure, x, COUNT(*) FILTER (side = 'train') AS t, COUNT(*) FILTER (side = 'score') AS s FROM num GROUP BY measure, x),
cv AS (SELECT measure, x, COUNT(*) FILTER (side = 'train') AS t, COUNT(*) FILTER (side = 'score') AS s FROM cat GROUP BY measure, x),
nt AS (SELECT measure, x, SUM(t) OVER (PARTITION BY measure) AS tn, SUM(s) OVER (PARTITION BY measure) AS sn,
              SUM(t) OVER (PARTITION BY measure ORDER BY x) AS tc, SUM(s) OVER (PARTITION BY measure ORDER BY x) AS sc FROM nv),
ct AS (SELECT *, SUM(t) OVER (PARTITION BY measure) AS tn, SUM(s) OVER (PARTITION BY measure) AS sn FROM cv)
SELECT measure, CAST(MAX(tn) AS BIGINT) AS train_n, CAST(MAX(sn) AS BIGINT) AS score_n,
       MAX(ABS(tc / NULLIF(tn, 0) - sc / NULLIF(sn, 0))) AS distance, CAST(NULL AS DOUBLE) AS unseen FROM nt GROUP BY measure
UNION ALL
SELECT measure, CAST(MAX(tn) AS BIGINT), CAST(MAX(sn) AS BIGINT), SUM(ABS(t / NULLIF(tn, 0) - s / NULLIF(sn, 0))) / 2,
       CASE WHEN MAX(tn) > 0 THEN COALESCE(SUM(s) FILTER (t = 0), 0) / NULLIF(MAX(sn), 0) END FROM ct GROUP BY measure
