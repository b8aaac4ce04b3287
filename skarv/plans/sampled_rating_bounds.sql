-- Exact 1st and 99th percentile bounds of the 1% per-career sample.
WITH sample AS (
  SELECT career, r AS row_in_career, review_id, rating FROM (
    SELECT career, review_id, rating,
           row_number() OVER (PARTITION BY career ORDER BY review_id) AS r
    FROM reviews WHERE rating IS NOT NULL)
  WHERE r >= 7 AND (r - 7) % 100 = 0
),
b_ranked AS (
  SELECT rating, row_number() OVER (ORDER BY rating) - 1 AS pos FROM sample WHERE rating IS NOT NULL
),
b AS (
  SELECT c.m,
         (SELECT rating FROM b_ranked WHERE pos = c.m // 100) AS lo,
         (SELECT rating FROM b_ranked WHERE pos = (99 * c.m) // 100) AS hi
  FROM (SELECT count(*) AS m FROM b_ranked) c
)
SELECT m, lo, hi FROM b
