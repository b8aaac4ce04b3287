-- Exact 1st and 99th percentile ratings by zero-based rank.
WITH b_ranked AS (
  SELECT rating, row_number() OVER (ORDER BY rating) - 1 AS pos FROM reviews WHERE rating IS NOT NULL
),
b AS (
  SELECT c.n,
         (SELECT rating FROM b_ranked WHERE pos = c.n // 100) AS lo,
         (SELECT rating FROM b_ranked WHERE pos = (99 * c.n) // 100) AS hi
  FROM (SELECT count(*) AS n FROM b_ranked) c
)
SELECT n, lo, hi FROM b
