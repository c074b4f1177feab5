WITH c AS (SELECT DISTINCT * FROM content_log)
SELECT user_id, CAST(COUNT(*) FILTER (WHERE content_type_id = 0) AS BIGINT) AS questions,
       CAST(COUNT(*) FILTER (WHERE content_type_id = 0 AND answered_correctly = 1) AS BIGINT) AS correct,
       CAST(COUNT(*) FILTER (WHERE content_type_id = 1) AS BIGINT) AS lectures,
       CAST(COUNT(DISTINCT task_container_id) AS BIGINT) AS bundles, CAST(MAX(timestamp) AS BIGINT) AS last_timestamp,
       CAST(COUNT(*) FILTER (WHERE content_type_id = 0 AND prior_question_had_explanation) AS BIGINT) AS explained
FROM c GROUP BY user_id
