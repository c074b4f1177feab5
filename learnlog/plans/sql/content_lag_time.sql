WITH c AS (SELECT DISTINCT * FROM content_log),
l AS (SELECT row_id, user_id, timestamp, prior_question_elapsed_time,
             timestamp - LAG(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, row_id) AS d FROM c)
SELECT row_id, user_id, CAST(floor(timestamp / 1000) AS BIGINT) AS ts_s,
       COALESCE(d / 1000.0, 0.0) AS lag_time, ln(1 + COALESCE(d / 1000.0, 0.0)) AS log_lag,
       prior_question_elapsed_time / 1000.0 AS prior_elapsed_s
FROM l
