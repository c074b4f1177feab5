WITH t AS (SELECT DISTINCT * FROM scoring_log WHERE answer = -1),
s AS (SELECT user_id, AVG(prediction) AS score FROM fold_predictions GROUP BY user_id),
l AS (SELECT t.*, CASE WHEN s.score >= 0.9 THEN 1 WHEN s.score <= CAST(1 AS DOUBLE) - 0.9 THEN 0 END AS label
      FROM t JOIN s USING (user_id))
SELECT row_id, user_id, item_id, test_id, CAST(label AS INTEGER) AS answer, ts, tag FROM l WHERE label IS NOT NULL
