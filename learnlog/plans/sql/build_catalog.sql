SELECT 0 AS content_type_id, question_id AS content_id, part, tags, bundle_id, correct_answer, CAST(NULL AS VARCHAR) AS type_of FROM questions
UNION ALL
SELECT 1, lecture_id, part, CAST(tag AS VARCHAR), NULL, NULL, type_of FROM lectures
