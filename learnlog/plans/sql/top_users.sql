{users}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, CAST(rows AS BIGINT) AS rows
FROM u ORDER BY rows DESC, user_id LIMIT 9
