{passes}
SELECT row_id, CAST(sec - MIN(sec) OVER (PARTITION BY user_id, test_id, attempt) AS BIGINT) AS since_start FROM p
