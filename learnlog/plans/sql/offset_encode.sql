WITH r AS (SELECT c.row_id, c.content_id, q.part, q.tags FROM content_log c JOIN questions q ON c.content_id = q.question_id
           WHERE c.content_type_id = 0),
f AS (SELECT 0 AS ci, 'content_id' AS col, CAST(content_id AS VARCHAR) AS value, MIN(row_id) AS fr FROM r GROUP BY content_id
      UNION ALL SELECT 1, 'part', CAST(part AS VARCHAR), MIN(row_id) FROM r GROUP BY part
      UNION ALL SELECT 2, 'tags', tags, MIN(row_id) FROM r WHERE tags IS NOT NULL GROUP BY tags)
SELECT col AS "column", value, CAST(ROW_NUMBER() OVER (ORDER BY ci, fr, value) AS INTEGER) AS id FROM f
