SELECT row_id, user_id, item_id, test_id, answer, ts, tag FROM (SELECT DISTINCT * FROM answer_log)
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, row_id) = 1
