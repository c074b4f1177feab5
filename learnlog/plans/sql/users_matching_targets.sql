WITH a AS (SELECT DISTINCT * FROM answer_log),
tt AS (SELECT DISTINCT test_id FROM scoring_log WHERE answer = -1),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC, row_id DESC) AS rl,
                ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, row_id) AS rf FROM a)
SELECT 'last' AS edge, CAST(COUNT(*) AS BIGINT) AS users, CAST(COUNT(*) FILTER (WHERE test_id IN (SELECT test_id FROM tt)) AS BIGINT) AS matching FROM r WHERE rl = 1
UNION ALL
SELECT 'first', COUNT(*), COUNT(*) FILTER (WHERE test_id IN (SELECT test_id FROM tt)) FROM r WHERE rf = 1
