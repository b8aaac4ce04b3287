-- Landed reviews received more than thirty days after their review date.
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
dated AS (
  SELECT file_path, line_no, review_id, COALESCE((CASE
    WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(review_date, '0000')
      THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(review_date, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(review_date, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(review_date, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(review_date, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), CASE WHEN regexp_full_match(review_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND NOT starts_with(review_date, '0000') THEN CAST(try_strptime(review_date, '%Y/%m/%d') AS DATE) END) AS review_day,
         CAST(timezone('UTC', received_at) AS DATE) AS received_day
  FROM parsed
)
SELECT file_path, line_no, review_id, review_day, received_day,
       CAST(datediff('day', review_day, received_day) AS INTEGER) AS lag_days
FROM dated
WHERE review_day IS NOT NULL AND datediff('day', review_day, received_day) > 30
