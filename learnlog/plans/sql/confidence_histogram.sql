WITH m AS (SELECT run, user_id, AVG(prediction) AS p FROM fold_predictions GROUP BY run, user_id HAVING COUNT(prediction) > 0),
e AS (SELECT * FROM (VALUES (0, 'l0', -0.0001, 0.1), (1, 'l1', 0.1, 0.2), (2, 'l2', 0.2, 0.3), (3, 'l3', 0.3, 0.4),
        (4, 'm4', 0.4, 0.5), (5, 'm5', 0.5, 0.6), (6, 'm6', 0.6, 0.7), (7, 'h7', 0.7, 0.8), (8, 'h8', 0.8, 0.9),
        (9, 'h9', 0.9, 1.001)) t(i, bin, lo, hi)),
g AS (SELECT DISTINCT run FROM fold_predictions)
SELECT g.run, e.bin, CAST(COUNT(m.p) AS BIGINT) AS count
FROM g CROSS JOIN e LEFT JOIN m ON m.run = g.run AND m.p > CAST(e.lo AS DOUBLE) AND m.p <= CAST(e.hi AS DOUBLE)
GROUP BY g.run, e.bin
