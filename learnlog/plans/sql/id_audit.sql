WITH a AS (SELECT DISTINCT * FROM answer_log)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT COUNT(DISTINCT substr(test_id, 3, 1)) AS categories, COUNT(DISTINCT substr(test_id, 8, 3)) AS test_serials,
         COUNT(DISTINCT substr(item_id, 8, 3)) AS item_numbers, COUNT(DISTINCT test_id) AS tests, COUNT(DISTINCT item_id) AS items,
         COUNT(*) FILTER (WHERE substr(item_id, 2, 6) = substr(test_id, 2, 3) || substr(test_id, 8, 3)) AS rows_agree,
         COUNT(*) FILTER (WHERE NOT (substr(item_id, 2, 6) = substr(test_id, 2, 3) || substr(test_id, 8, 3))) AS rows_disagree
  FROM a) UNPIVOT (value FOR metric IN (categories, test_serials, item_numbers, tests, items, rows_agree, rows_disagree))
