SELECT user_id, CAST(COUNT(*) AS INTEGER) AS length, list(item_id ORDER BY ts, row_id) AS item_id,
       list(test_id ORDER BY ts, row_id) AS test_id, list(tag ORDER BY ts, row_id) AS tag, list(answer ORDER BY ts, row_id) AS answer
FROM (SELECT DISTINCT * FROM answer_log) GROUP BY user_id
