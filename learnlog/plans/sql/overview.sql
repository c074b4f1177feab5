SELECT 'train' AS source, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
  CAST(COUNT(DISTINCT item_id) AS BIGINT) AS items, CAST(COUNT(DISTINCT test_id) AS BIGINT) AS tests,
  CAST(COUNT(DISTINCT tag) AS BIGINT) AS tags, AVG(CASE WHEN answer IN (0, 1) THEN answer END) AS accuracy,
  CAST(COUNT(*) FILTER (WHERE answer = -1) AS BIGINT) AS target_rows
FROM (SELECT DISTINCT * FROM answer_log)
UNION ALL
SELECT 'score', COUNT(*), COUNT(DISTINCT user_id), COUNT(DISTINCT item_id), COUNT(DISTINCT test_id), COUNT(DISTINCT tag),
  AVG(CASE WHEN answer IN (0, 1) THEN answer END), COUNT(*) FILTER (WHERE answer = -1)
FROM (SELECT DISTINCT * FROM scoring_log)
