SELECT user_id, string_agg(c, '' ORDER BY c) AS signature, CAST(COUNT(*) AS BIGINT) AS n_categories
FROM (SELECT DISTINCT user_id, substr(test_id, 3, 1) AS c FROM answer_log) GROUP BY user_id
