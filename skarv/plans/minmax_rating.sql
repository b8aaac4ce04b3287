-- Ratings scaled by the true minimum and maximum of the present ratings.
WITH mm AS (SELECT min(rating) AS lo, max(rating) AS hi FROM reviews),
raw AS (
  SELECT review_id, rating,
         CASE WHEN rating IS NULL OR mm.hi = mm.lo THEN NULL ELSE (rating - mm.lo) / (mm.hi - mm.lo) END AS s_raw
  FROM reviews, mm
),
s_a AS (
  SELECT *, s_raw * 100.0::DOUBLE AS s_p, s_raw * 134217729.0::DOUBLE AS s_c FROM raw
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
