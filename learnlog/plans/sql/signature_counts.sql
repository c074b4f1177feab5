SELECT signature, CAST(COUNT(*) AS BIGINT) AS users FROM (
  SELECT user_id, string_agg(c, '' ORDER BY c) AS signature
  FROM (SELECT DISTINCT user_id, substr(test_id, 3, 1) AS c FROM answer_log) GROUP BY user_id) GROUP BY signature
