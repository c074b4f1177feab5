SELECT DISTINCT row_id, user_id, item_id, test_id, answer, ts, tag FROM answer_log
