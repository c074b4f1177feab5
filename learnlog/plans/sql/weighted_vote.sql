WITH k AS (SELECT p.user_id, p.prediction, s.auc AS w FROM fold_predictions p LEFT JOIN run_scores s USING (run, fold))
SELECT user_id,
       SUM(CASE WHEN prediction IS NOT NULL AND w IS NOT NULL THEN w * prediction END)
         / NULLIF(SUM(CASE WHEN prediction IS NOT NULL AND w IS NOT NULL THEN w END), 0) AS prediction,
       CAST(COUNT(*) FILTER (WHERE prediction IS NOT NULL AND w IS NOT NULL) AS BIGINT) AS rows
FROM k GROUP BY user_id
