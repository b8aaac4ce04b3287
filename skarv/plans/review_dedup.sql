-- Each distinct review row once.
SELECT DISTINCT review_id, longitude, latitude, altitude, review_date, temperature, rating, user_id, user_birthday, nation, career, income FROM reviews
