-- Reviews merged with the newest valid landed line of each review_id.
WITH feed_split AS (
  -- one trailing carriage return removed, then split on | keeping empty fields
  SELECT file_path, line_no, received_at, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '|') AS f
  FROM review_feed
),
feed_checked AS (
  SELECT *,
         CASE
           WHEN len(f) <> 12 OR f[1] = '' THEN 'field_count'
           WHEN NOT (regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
                     AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?')
                     AND (f[7] = '?' OR regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?'))
                     AND (f[12] = '?' OR regexp_full_match(f[12], '-?[0-9]+(\.[0-9]+)?'))) THEN 'bad_number'
         END AS reason
  FROM feed_split
),
parsed AS (
  SELECT file_path, line_no, received_at,
         f[1] AS review_id, TRY_CAST(f[2] AS DOUBLE) AS longitude, TRY_CAST(f[3] AS DOUBLE) AS latitude,
         TRY_CAST(f[4] AS DOUBLE) AS altitude, f[5] AS review_date, f[6] AS temperature,
         CASE WHEN f[7] = '?' THEN NULL ELSE TRY_CAST(f[7] AS DOUBLE) END AS rating,
         f[8] AS user_id, f[9] AS user_birthday, f[10] AS nation, f[11] AS career,
         CASE WHEN f[12] = '?' THEN NULL ELSE TRY_CAST(f[12] AS DOUBLE) END AS income
  FROM feed_checked
  WHERE reason IS NULL
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
                                 ORDER BY received_at DESC, file_path DESC, line_no DESC) AS rn
    FROM parsed)
  WHERE rn = 1
),
target AS (SELECT DISTINCT review_id, longitude, latitude, altitude, review_date, temperature, rating, user_id, user_birthday, nation, career, income FROM reviews)
SELECT review_id, longitude, latitude, altitude, review_date, temperature, rating, user_id, user_birthday, nation, career, income FROM newest
UNION ALL
SELECT review_id, longitude, latitude, altitude, review_date, temperature, rating, user_id, user_birthday, nation, career, income FROM target t
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.review_id = t.review_id)
