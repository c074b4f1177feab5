WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC, row_id DESC) AS e FROM (SELECT DISTINCT * FROM answer_log)),
k AS (SELECT user_id, list(answer ORDER BY ts, row_id) AS a FROM r WHERE e <= 300 GROUP BY user_id),
p AS (SELECT user_id, len(a) AS n, list_concat(list_transform(range(300 - len(a)), lambda x: 0), a) AS answer,
             list_concat(list_transform(range(300 - len(a)), lambda x: 0), list_transform(a, lambda x: 1)) AS mask FROM k)
SELECT user_id, CAST(answer AS INTEGER[]) AS answer, CAST(mask AS INTEGER[]) AS mask,
  CAST(list_transform(range(1, 301), lambda i: CASE WHEN i = 1 THEN 0 ELSE (answer[i - 1] + 1) * mask[i - 1] END) AS INTEGER[]) AS channel,
  CAST(n - 1 AS INTEGER) AS gather_index
FROM p
