WITH a AS (SELECT DISTINCT * FROM answer_log)
SELECT user_id, answer AS last_answer FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC, row_id DESC) AS r FROM a) WHERE r = 1
