WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (
  SELECT row_id, user_id,
         ROW_NUMBER() OVER w - 1 AS prior_count,
         SUM(CASE WHEN answer = 1 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pr
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, row_id)
)
SELECT row_id, user_id, CAST(prior_count AS BIGINT) AS prior_count,
       CAST(CASE WHEN prior_count > 0 THEN pr END AS BIGINT) AS prior_right,
       CASE WHEN prior_count > 0 THEN pr / prior_count END AS prior_acc
FROM b
