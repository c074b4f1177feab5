WITH a AS (SELECT DISTINCT * FROM answer_log),
h AS (SELECT *, SUM(answer) OVER w AS r, COUNT(*) OVER w AS n FROM a
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (SELECT substr(test_id, 3, 1) AS g, answer AS y, CAST(r AS DOUBLE) / n AS p FROM h WHERE n > 0),
x AS (SELECT g, y, p FROM s UNION ALL SELECT 'all', y, p FROM s),
ps AS (SELECT g, p, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) FILTER (WHERE y = 0) AS neg FROM x GROUP BY g, p),
cu AS (SELECT *, SUM(neg) OVER (PARTITION BY g ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM ps),
au AS (SELECT g, CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
                      THEN SUM(pos * (COALESCE(below, 0) + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc FROM cu GROUP BY g),
m AS (SELECT g, COUNT(*) AS rows, AVG(CASE WHEN (p >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
             AVG(LEAST(CASE WHEN y = 1 THEN (CASE WHEN p > 0 THEN -ln(p) ELSE 100 END)
                            ELSE (CASE WHEN p < 1 THEN -ln(1 - p) ELSE 100 END) END, 100)) AS log_loss
      FROM x GROUP BY g)
SELECT m.g AS "group", CAST(m.rows AS BIGINT) AS rows, CAST(au.auc AS DOUBLE) AS auc, m.accuracy, m.log_loss
FROM m JOIN au USING (g)
