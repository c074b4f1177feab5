WITH a AS (SELECT DISTINCT * FROM answer_log),
b AS (SELECT *, CASE WHEN LAG(test_id) OVER (PARTITION BY user_id ORDER BY ts, row_id) IS DISTINCT FROM test_id
                     THEN 1 ELSE 0 END AS st FROM a),
c AS (SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM b)
SELECT row_id, AVG(answer) OVER (PARTITION BY user_id, run ORDER BY ts, row_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_acc FROM c
