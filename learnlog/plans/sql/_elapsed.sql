WITH ea AS (SELECT CAST(COALESCE(CAST(epoch(ts) AS BIGINT) - LAG(CAST(epoch(ts) AS BIGINT)) OVER (PARTITION BY user_id ORDER BY ts, row_id), 0) AS BIGINT) AS elapsed
            FROM (SELECT DISTINCT * FROM answer_log)),
es AS (SELECT row_id, CAST(COALESCE(CAST(epoch(ts) AS BIGINT) - LAG(CAST(epoch(ts) AS BIGINT)) OVER (PARTITION BY user_id ORDER BY ts, row_id), 0) AS BIGINT) AS elapsed
            FROM (SELECT DISTINCT * FROM scoring_log))
