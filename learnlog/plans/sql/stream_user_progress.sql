WITH a AS (SELECT DISTINCT * FROM answer_log)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE answer = 1) AS BIGINT) AS "right",
       COUNT(*) FILTER (WHERE answer = 1) / COUNT(*) AS accuracy, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       CAST(COUNT(DISTINCT test_id) AS BIGINT) AS tests
FROM a GROUP BY user_id
