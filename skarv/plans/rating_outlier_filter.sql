-- Reviews inside the box whose rating is missing or strictly within the exact bounds.
WITH b_ranked AS (
  SELECT rating, row_number() OVER (ORDER BY rating) - 1 AS pos FROM reviews WHERE rating IS NOT NULL
),
b AS (
  SELECT c.n,
         (SELECT rating FROM b_ranked WHERE pos = c.n // 100) AS lo,
         (SELECT rating FROM b_ranked WHERE pos = (99 * c.n) // 100) AS hi
  FROM (SELECT count(*) AS n FROM b_ranked) c
)
SELECT review_id, longitude, latitude, altitude, review_date, temperature, rating, user_id, user_birthday, nation, career, income FROM reviews, b
WHERE longitude > 8.1461259::DOUBLE AND longitude < 11.1993265::DOUBLE AND latitude > 56.5824856::DOUBLE AND latitude < 57.750511::DOUBLE AND (rating IS NULL OR (b.lo IS NOT NULL AND rating > b.lo AND rating < b.hi))
