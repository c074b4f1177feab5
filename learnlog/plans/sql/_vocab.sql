WITH v0 AS (
  SELECT DISTINCT 'item_id' AS col, item_id AS value FROM answer_log UNION
  SELECT DISTINCT 'test_id', test_id FROM answer_log UNION
  SELECT DISTINCT 'tag', CAST(tag AS VARCHAR) FROM answer_log WHERE tag IS NOT NULL UNION
  SELECT 'item_id', 'unknown' UNION SELECT 'test_id', 'unknown' UNION SELECT 'tag', 'unknown'),
v AS (SELECT col, value, CAST(ROW_NUMBER() OVER (PARTITION BY col ORDER BY value COLLATE "C") - 1 AS INTEGER) AS id FROM v0)
