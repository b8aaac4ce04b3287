-- Every present rating with its zero-based position in ascending order.
SELECT row_number() OVER (ORDER BY rating) - 1 AS position, rating
FROM reviews WHERE rating IS NOT NULL
