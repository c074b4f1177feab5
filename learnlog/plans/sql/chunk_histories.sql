WITH r AS (SELECT row_id, user_id, CAST(FLOOR(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC, row_id DESC) / 300) AS INTEGER) AS chunk
           FROM (SELECT DISTINCT * FROM answer_log)),
p AS (SELECT user_id, chunk, ROW_NUMBER() OVER (ORDER BY user_id DESC, chunk) - 1 AS pr FROM (SELECT DISTINCT user_id, chunk FROM r))
SELECT r.row_id, r.user_id, r.chunk, CAST(10000 + p.pr AS BIGINT) AS pseudo_user FROM r JOIN p USING (user_id, chunk)
