{attempt_times}
SELECT user_id, test_id, CAST(attempt AS BIGINT) AS attempt, CAST(rows AS BIGINT) AS rows, duration FROM pa
