WITH tr AS (SELECT DISTINCT * FROM answer_log),
sc AS (SELECT DISTINCT row_id, user_id, item_id, test_id, CASE WHEN answer = -1 THEN NULL ELSE answer END AS answer, ts, tag FROM scoring_log),
b AS (SELECT 'train' AS source, * FROM tr UNION ALL SELECT 'score', * FROM sc),
h AS (SELECT *, COUNT(*) OVER w AS prior_count, SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER w AS pr FROM b
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
ts AS (SELECT test_id, AVG(answer) AS test_mean, COUNT(*) FILTER (WHERE answer = 1) AS test_sum FROM tr GROUP BY test_id),
gs AS (SELECT tag, AVG(answer) AS tag_mean, COUNT(*) FILTER (WHERE answer = 1) AS tag_sum FROM tr WHERE tag IS NOT NULL GROUP BY tag)
SELECT source, row_id, user_id, h.tag, CAST(prior_count AS BIGINT) AS prior_count,
       CAST(CASE WHEN prior_count > 0 THEN pr END AS BIGINT) AS prior_right,
       CASE WHEN prior_count > 0 THEN CAST(pr AS DOUBLE) / prior_count END AS prior_acc,
       test_mean, CAST(test_sum AS BIGINT) AS test_sum, tag_mean, CAST(tag_sum AS BIGINT) AS tag_sum
FROM h LEFT JOIN ts USING (test_id) LEFT JOIN gs ON h.tag = gs.tag
