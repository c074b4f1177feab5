WITH m AS (SELECT run, user_id, AVG(prediction) AS prediction, COUNT(prediction) AS n_folds FROM fold_predictions GROUP BY run, user_id)
SELECT run, CAST(ROW_NUMBER() OVER (PARTITION BY run ORDER BY user_id) - 1 AS BIGINT) AS id, user_id, prediction,
       CAST(n_folds AS BIGINT) AS n_folds FROM m
