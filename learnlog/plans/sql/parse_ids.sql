SELECT DISTINCT row_id,
  CAST(substr(item_id, 8, 3) AS INTEGER) - 1 AS problem_number,
  CAST(substr(test_id, 2, 3) AS INTEGER) AS test_pre,
  CAST(substr(test_id, 8, 3) AS INTEGER) AS test_post,
  CAST(substr(test_id, 3, 1) AS INTEGER) AS category,
  substr(item_id, 2, 6) AS test_total_id
FROM answer_log
