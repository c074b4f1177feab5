WITH g AS (SELECT user_id, COUNT(*) FILTER (WHERE prediction >= 0.5) AS votes, COUNT(prediction) AS n,
                  AVG(prediction) AS mean FROM fold_predictions GROUP BY user_id)
SELECT user_id, CAST(votes AS BIGINT) AS votes, CAST(n AS BIGINT) AS n, mean,
       CAST(CASE WHEN n = 0 THEN NULL WHEN votes > n - votes THEN 1 WHEN votes < n - votes THEN 0
                 WHEN mean >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM g
