WITH m AS (SELECT run, user_id, AVG(prediction) AS p FROM fold_predictions GROUP BY run, user_id HAVING COUNT(prediction) > 0),
b AS (SELECT run FROM run_scores GROUP BY run ORDER BY AVG(auc) DESC, run LIMIT 1),
r AS (SELECT m.user_id, m.p AS ref FROM m JOIN b USING (run)),
s AS (SELECT m.run, COUNT(*) AS users, AVG(CASE WHEN (m.p >= 0.5) = (r.ref >= 0.5) THEN 1.0 ELSE 0.0 END) AS agreement,
             AVG(abs(m.p - r.ref)) AS mad FROM m JOIN r USING (user_id) GROUP BY m.run)
SELECT g.run, g.run = (SELECT run FROM b) AS is_best, CAST(COALESCE(s.users, 0) AS BIGINT) AS users, s.agreement, s.mad
FROM (SELECT DISTINCT run FROM fold_predictions) g LEFT JOIN s USING (run)
