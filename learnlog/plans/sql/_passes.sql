-- Shared prelude: each row once, seconds, test size, k, attempt and pos.
WITH a AS (SELECT DISTINCT * FROM answer_log),
sz AS (SELECT test_id, COUNT(DISTINCT item_id) AS n FROM a GROUP BY test_id),
b AS (
  SELECT a.*, CAST(epoch(ts) AS BIGINT) AS sec, sz.n,
         ROW_NUMBER() OVER (PARTITION BY user_id, a.test_id ORDER BY ts, row_id) - 1 AS k
  FROM a JOIN sz ON a.test_id = sz.test_id
),
p AS (SELECT *, k // n AS attempt, k % n AS pos FROM b)
