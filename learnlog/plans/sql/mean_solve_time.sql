{attempt_times}
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS key, CAST(COUNT(time) AS BIGINT) AS rows, AVG(time) AS mean_time FROM t GROUP BY user_id
UNION ALL
SELECT 'item', item_id, CAST(COUNT(time) AS BIGINT), AVG(time) FROM t GROUP BY item_id
