-- Reviews whose rating is missing or strictly between 10 and 90.
SELECT review_id, rating FROM reviews
WHERE rating IS NULL OR (rating > 10.0::DOUBLE AND rating < 90.0::DOUBLE)
