SELECT run, fold, auc, acc FROM run_scores
UNION ALL
SELECT run, CAST(NULL AS INTEGER), AVG(auc), AVG(acc) FROM run_scores GROUP BY run
