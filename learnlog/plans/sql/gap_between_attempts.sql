{passes}
, pa AS (SELECT user_id, test_id, attempt, MIN(sec) AS s, MAX(sec) AS e FROM p GROUP BY user_id, test_id, attempt),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY s, test_id, attempt) AS i,
                ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY e, test_id, attempt) AS j FROM pa)
SELECT x.user_id, x.test_id, CAST(x.attempt AS BIGINT) AS attempt, CAST(x.s AS BIGINT) AS start_sec, CAST(x.e AS BIGINT) AS end_sec,
       CAST(COALESCE(x.s - y.e, 0) AS BIGINT) AS gap
FROM r x LEFT JOIN r y ON x.user_id = y.user_id AND y.j = x.i - 1
