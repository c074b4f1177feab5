SELECT test_id, CAST(COUNT(DISTINCT item_id) AS BIGINT) AS n_items FROM answer_log GROUP BY test_id
