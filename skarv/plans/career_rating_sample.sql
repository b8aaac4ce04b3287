-- Per career, every hundredth present rating in review_id order from row 7.
WITH sample AS (
  SELECT career, r AS row_in_career, review_id, rating FROM (
    SELECT career, review_id, rating,
           row_number() OVER (PARTITION BY career ORDER BY review_id) AS r
    FROM reviews WHERE rating IS NOT NULL)
  WHERE r >= 7 AND (r - 7) % 100 = 0
)
SELECT career, row_in_career, review_id, rating FROM sample
