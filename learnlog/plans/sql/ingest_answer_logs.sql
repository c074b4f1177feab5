WITH r AS (SELECT 'train' AS source, * FROM (SELECT DISTINCT * FROM answer_log)
           UNION ALL SELECT 'score', * FROM (SELECT DISTINCT * FROM scoring_log))
SELECT source, row_id, user_id, item_id, test_id, CAST(CASE WHEN answer = -1 THEN NULL ELSE answer END AS INTEGER) AS answer, ts, tag
FROM r
WHERE regexp_full_match(item_id, 'A[0-9]{9}') AND regexp_full_match(test_id, 'A0[1-9]0000[0-9]{3}')
  AND substr(item_id, 2, 6) = substr(test_id, 2, 3) || substr(test_id, 8, 3)
  AND (answer IN (0, 1) OR (source = 'score' AND answer = -1))
