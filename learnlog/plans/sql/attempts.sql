{passes}
SELECT row_id, CAST(n AS BIGINT) AS n, CAST(attempt AS BIGINT) AS attempt, CAST(pos AS BIGINT) AS pos FROM p
