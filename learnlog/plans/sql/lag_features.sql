WITH a AS (SELECT DISTINCT * FROM answer_log)
SELECT row_id, LAG(answer, 1) OVER w AS answer_shift1, LAG(answer, 2) OVER w AS answer_shift2,
       LAG(answer, 3) OVER w AS answer_shift3, LAG(answer, 4) OVER w AS answer_shift4
FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, row_id)
