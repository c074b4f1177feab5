WITH u AS (SELECT user_id, COUNT(*) AS rows, AVG(answer) AS x FROM (SELECT DISTINCT * FROM answer_log) GROUP BY user_id)
