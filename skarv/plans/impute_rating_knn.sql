-- Missing ratings from the three donors at the site whose incomes are nearest.
WITH donors AS (
  SELECT DISTINCT longitude, latitude, altitude, review_id, income, rating
  FROM reviews WHERE rating IS NOT NULL AND income IS NOT NULL
),
gaps AS (
  SELECT DISTINCT longitude, latitude, altitude, income
  FROM reviews WHERE rating IS NULL AND income IS NOT NULL
),
cand AS (
  SELECT g.longitude, g.latitude, g.altitude, g.income, d.rating,
         row_number() OVER (PARTITION BY g.longitude, g.latitude, g.altitude, g.income
                            ORDER BY abs(d.income - g.income), d.income, d.review_id) AS k
  FROM gaps g JOIN donors d
    ON d.longitude = g.longitude AND d.latitude = g.latitude AND d.altitude = g.altitude
),
means AS (
  SELECT longitude, latitude, altitude, income, avg(rating) AS m FROM cand WHERE k <= 3 GROUP BY ALL
),
f_a AS (
  SELECT *, m * 100.0::DOUBLE AS f_p, m * 134217729.0::DOUBLE AS f_c FROM means
),
f_b AS (
  SELECT *, f_c - (f_c - m) AS f_hi, floor(f_p) AS f_fl FROM f_a
),
f_e AS (
  SELECT *, (f_hi * 100.0::DOUBLE - f_p) + (m - f_hi) * 100.0::DOUBLE AS f_err FROM f_b
),
f AS (
  SELECT *, (CASE WHEN m IS NULL THEN NULL
                 WHEN f_p - f_fl > 0.5 THEN f_fl + 1
                 WHEN f_p - f_fl < 0.5 THEN f_fl
                 WHEN f_err > 0 THEN f_fl + 1
                 WHEN f_err < 0 THEN f_fl
                 WHEN f_fl % 2 = 0 THEN f_fl
                 ELSE f_fl + 1 END) / 100.0::DOUBLE AS fill
  FROM f_e
)
SELECT r.review_id, r.longitude, r.latitude, r.altitude, r.income,
       CASE WHEN r.rating IS NOT NULL THEN r.rating ELSE COALESCE(f.fill, 0.5) END AS rating,
       r.rating IS NULL AS rating_imputed
FROM reviews r LEFT JOIN f
  ON f.longitude = r.longitude AND f.latitude = r.latitude AND f.altitude = r.altitude AND f.income = r.income
