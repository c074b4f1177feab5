WITH a AS (SELECT DISTINCT * FROM answer_log)
SELECT 'item' AS kind, item_id AS key, AVG(answer) AS mean, CAST(SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) AS BIGINT) AS sum, CAST(COUNT(*) AS BIGINT) AS count FROM a GROUP BY item_id
UNION ALL SELECT 'test', test_id, AVG(answer), CAST(SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM a GROUP BY test_id
UNION ALL SELECT 'tag', CAST(tag AS VARCHAR), AVG(answer), CAST(SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM a WHERE tag IS NOT NULL GROUP BY tag
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), AVG(answer), CAST(SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM a GROUP BY user_id
