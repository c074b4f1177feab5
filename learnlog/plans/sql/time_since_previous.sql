WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS sec FROM a)
SELECT row_id, CAST(COALESCE(sec - LAG(sec) OVER (PARTITION BY user_id ORDER BY ts, row_id), 0) AS BIGINT) AS elapsed FROM b
