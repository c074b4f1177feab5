{attempt_times}
SELECT test_id, CAST(attempt AS BIGINT) AS attempt, CAST(COUNT(*) AS BIGINT) AS passes, AVG(duration) AS mean_duration
FROM pa GROUP BY test_id, attempt
