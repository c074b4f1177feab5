WITH a AS (SELECT DISTINCT * FROM answer_log)
SELECT row_id, user_id, CAST(COUNT(*) OVER w AS BIGINT) AS rows_so_far, AVG(answer) OVER w AS acc_so_far
FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
