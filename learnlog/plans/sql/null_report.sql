WITH c AS (SELECT DISTINCT * FROM content_log),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY timestamp, row_id) AS f,
             ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY timestamp DESC, row_id DESC) AS l FROM c),
s AS (SELECT 'all' AS scope, * FROM o UNION ALL SELECT 'first', * FROM o WHERE f = 1 UNION ALL SELECT 'last', * FROM o WHERE l = 1),
u AS (UNPIVOT (SELECT scope, COUNT(*) AS rows,
    COUNT(*) - COUNT(row_id) AS row_id, COUNT(*) - COUNT(timestamp) AS timestamp, COUNT(*) - COUNT(user_id) AS user_id,
    COUNT(*) - COUNT(content_id) AS content_id, COUNT(*) - COUNT(content_type_id) AS content_type_id,
    COUNT(*) - COUNT(task_container_id) AS task_container_id, COUNT(*) - COUNT(user_answer) AS user_answer,
    COUNT(*) - COUNT(answered_correctly) AS answered_correctly,
    COUNT(*) - COUNT(prior_question_elapsed_time) AS prior_question_elapsed_time,
    COUNT(*) - COUNT(prior_question_had_explanation) AS prior_question_had_explanation
  FROM s GROUP BY scope)
  ON row_id, timestamp, user_id, content_id, content_type_id, task_container_id, user_answer, answered_correctly,
     prior_question_elapsed_time, prior_question_had_explanation INTO NAME "column" VALUE nulls)
SELECT scope, "column", CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls FROM u WHERE nulls > 0
