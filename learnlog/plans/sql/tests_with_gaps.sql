SELECT * FROM (SELECT test_id, MAX(CAST(substr(item_id, -3, 3) AS INTEGER)) AS max_item,
                      CAST(COUNT(DISTINCT item_id) AS BIGINT) AS n_items FROM answer_log GROUP BY test_id)
WHERE max_item <> n_items
