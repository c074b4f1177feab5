WITH c AS (SELECT DISTINCT * FROM content_log)
SELECT user_id, row_id, MIN(row_id) OVER (PARTITION BY user_id) AS first_row_id FROM c
QUALIFY content_type_id = 0
