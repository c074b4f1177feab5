{users}
SELECT CAST(rows AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS users, AVG(x) AS mean_accuracy FROM u GROUP BY rows
