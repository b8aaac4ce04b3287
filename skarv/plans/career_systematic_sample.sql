-- Per career, every hundredth review in review_id order from row 7.
SELECT career, r AS row_in_career, review_id, longitude, latitude, altitude, review_date, temperature,
       rating, user_id, user_birthday, nation, income
FROM (SELECT *, row_number() OVER (PARTITION BY career ORDER BY review_id) AS r FROM reviews)
WHERE r >= 7 AND (r - 7) % 100 = 0
