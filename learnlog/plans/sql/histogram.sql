{users}
, s AS (SELECT MIN(x) AS lo, MAX(x) AS hi, AVG(x) AS mean FROM u),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(FLOOR((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM u, s WHERE x IS NOT NULL),
c AS (SELECT bin, COUNT(*) AS users FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, lo + (g.i - 1) * (hi - lo) / 20 AS lower, lo + g.i * (hi - lo) / 20 AS upper,
       CAST(COALESCE(c.users, 0) AS BIGINT) AS users, mean
FROM range(1, 21) g(i) CROSS JOIN s LEFT JOIN c ON c.bin = g.i
