-- Ratings trimmed to the exact bounds, then scaled by them.
WITH b_ranked AS (
  SELECT rating, row_number() OVER (ORDER BY rating) - 1 AS pos FROM reviews WHERE rating IS NOT NULL
),
b AS (
  SELECT c.n,
         (SELECT rating FROM b_ranked WHERE pos = c.n // 100) AS lo,
         (SELECT rating FROM b_ranked WHERE pos = (99 * c.n) // 100) AS hi
  FROM (SELECT count(*) AS n FROM b_ranked) c
),
kept AS (
  SELECT review_id, rating,
         CASE WHEN rating IS NULL OR b.hi = b.lo THEN NULL ELSE (rating - b.lo) / (b.hi - b.lo) END AS s_raw
  FROM reviews, b
  WHERE rating IS NULL OR (b.lo IS NOT NULL AND rating > b.lo AND rating < b.hi)
),
s_a AS (
  SELECT *, s_raw * 100.0::DOUBLE AS s_p, s_raw * 134217729.0::DOUBLE AS s_c FROM kept
),
s_b AS (
  SELECT *, s_c - (s_c - s_raw) AS s_hi, floor(s_p) AS s_fl FROM s_a
),
s_e AS (
  SELECT *, (s_hi * 100.0::DOUBLE - s_p) + (s_raw - s_hi) * 100.0::DOUBLE AS s_err FROM s_b
),
s AS (
  SELECT *, (CASE WHEN s_raw IS NULL THEN NULL
                 WHEN s_p - s_fl > 0.5 THEN s_fl + 1
                 WHEN s_p - s_fl < 0.5 THEN s_fl
                 WHEN s_err > 0 THEN s_fl + 1
                 WHEN s_err < 0 THEN s_fl
                 WHEN s_fl % 2 = 0 THEN s_fl
                 ELSE s_fl + 1 END) / 100.0::DOUBLE AS rating_scaled
  FROM s_e
)
SELECT review_id, rating, rating_scaled FROM s
