WITH a AS (SELECT DISTINCT * FROM answer_log)
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS key, CAST(COUNT(*) AS BIGINT) AS rows, AVG(answer) AS accuracy FROM a GROUP BY user_id
UNION ALL SELECT 'item', item_id, COUNT(*), AVG(answer) FROM a GROUP BY item_id
UNION ALL SELECT 'test', test_id, COUNT(*), AVG(answer) FROM a GROUP BY test_id
UNION ALL SELECT 'tag', CAST(tag AS VARCHAR), COUNT(*), AVG(answer) FROM a WHERE tag IS NOT NULL GROUP BY tag
UNION ALL SELECT 'category', substr(test_id, 3, 1), COUNT(*), AVG(answer) FROM a GROUP BY substr(test_id, 3, 1)
