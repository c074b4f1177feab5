WITH p AS (SELECT DISTINCT test_id, item_id, CAST(substr(item_id, -3, 3) AS INTEGER) AS num FROM answer_log)
SELECT test_id, item_id, CAST(DENSE_RANK() OVER (PARTITION BY test_id ORDER BY num) - 1 AS INTEGER) AS "order" FROM p
