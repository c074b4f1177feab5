WITH a AS (SELECT DISTINCT * FROM answer_log), t AS (SELECT DISTINCT * FROM scoring_log WHERE answer = -1),
u AS (SELECT user_id, AVG(answer) AS x FROM a GROUP BY user_id)
SELECT (SELECT AVG(answer) FROM a WHERE test_id IN (SELECT test_id FROM t)) AS acc_tests,
       (SELECT AVG(answer) FROM a WHERE item_id IN (SELECT item_id FROM t)) AS acc_items,
       (SELECT AVG(answer) FROM a WHERE tag IN (SELECT tag FROM t WHERE tag IS NOT NULL)) AS acc_tags,
       (SELECT MIN(x) FROM u) AS min_user_acc, (SELECT AVG(x) FROM u) AS mean_user_acc
