SELECT test_id, item_id, BOOL_OR(t) AS in_train, BOOL_OR(NOT t) AS in_score FROM (
  SELECT test_id, item_id, TRUE AS t FROM answer_log UNION ALL SELECT test_id, item_id, FALSE FROM scoring_log)
GROUP BY test_id, item_id
