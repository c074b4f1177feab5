SELECT CAST(n AS BIGINT) AS n_categories, CAST(COUNT(*) AS BIGINT) AS users FROM (
  SELECT user_id, COUNT(DISTINCT substr(test_id, 3, 1)) AS n FROM answer_log GROUP BY user_id) GROUP BY n
