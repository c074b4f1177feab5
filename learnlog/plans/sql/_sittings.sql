{passes}
, o AS (SELECT *, SUM(CASE WHEN pos = 0 THEN 1 ELSE 0 END - CASE WHEN pos = n - 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open FROM p),
st AS (SELECT *, 1 + COALESCE(SUM(CASE WHEN open = 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sitting FROM o),
g AS (SELECT *, CASE WHEN open > 0 THEN LEAD(sec) OVER (PARTITION BY user_id ORDER BY ts, row_id) - sec END AS g FROM st),
gm AS (SELECT *, AVG(g) OVER (PARTITION BY user_id, sitting) AS gmean FROM g)
