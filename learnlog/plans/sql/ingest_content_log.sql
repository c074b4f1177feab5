WITH c AS (SELECT DISTINCT * FROM content_log)
SELECT c.row_id, c.timestamp, c.user_id, c.content_id, c.content_type_id, c.task_container_id,
       CAST(CASE WHEN c.content_type_id = 1 AND c.user_answer = -1 THEN NULL ELSE c.user_answer END AS INTEGER) AS user_answer,
       CAST(CASE WHEN c.content_type_id = 1 AND c.answered_correctly = -1 THEN NULL ELSE c.answered_correctly END AS INTEGER) AS answered_correctly,
       c.prior_question_elapsed_time, c.prior_question_had_explanation,
       COALESCE(q.part, l.part) AS part, CASE WHEN c.content_type_id = 0 THEN q.tags ELSE CAST(l.tag AS VARCHAR) END AS tags
FROM c LEFT JOIN questions q ON c.content_type_id = 0 AND c.content_id = q.question_id
       LEFT JOIN lectures l ON c.content_type_id = 1 AND c.content_id = l.lecture_id
WHERE q.question_id IS NOT NULL OR l.lecture_id IS NOT NULL
