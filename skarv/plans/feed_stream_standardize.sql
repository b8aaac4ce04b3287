-- Valid lines inside the box with normalised dates and Celsius temperatures.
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
kept AS (
  SELECT file_path, line_no, review_id, (CASE WHEN (CASE
    WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(review_date, '0000')
      THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(review_date, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(review_date, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(review_date, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(review_date, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END) IS NOT NULL THEN strftime((CASE
    WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(review_date, '0000')
      THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(review_date, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(review_date, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(review_date, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(review_date, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), '%Y/%m/%d') ELSE review_date END) AS review_date,
         (CASE WHEN (CASE
    WHEN regexp_full_match(user_birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(user_birthday, '0000')
      THEN CAST(try_strptime(user_birthday, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(user_birthday, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(user_birthday, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(user_birthday, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(user_birthday, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END) IS NOT NULL THEN strftime((CASE
    WHEN regexp_full_match(user_birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(user_birthday, '0000')
      THEN CAST(try_strptime(user_birthday, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(user_birthday, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(user_birthday, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(user_birthday, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(user_birthday, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), '%Y/%m/%d') ELSE user_birthday END) AS user_birthday, (CASE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℉') THEN (CAST(replace(temperature, '℉', '') AS DOUBLE) - 32.0::DOUBLE) / 1.8::DOUBLE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℃') THEN CAST(replace(temperature, '℃', '') AS DOUBLE) END) AS t_raw, rating
  FROM parsed WHERE longitude > 8.1461259::DOUBLE AND longitude < 11.1993265::DOUBLE AND latitude > 56.5824856::DOUBLE AND latitude < 57.750511::DOUBLE
),
t_a AS (
  SELECT *, t_raw * 100.0::DOUBLE AS t_p, t_raw * 134217729.0::DOUBLE AS t_c FROM kept
),
t_b AS (
  SELECT *, t_c - (t_c - t_raw) AS t_hi, floor(t_p) AS t_fl FROM t_a
),
t_e AS (
  SELECT *, (t_hi * 100.0::DOUBLE - t_p) + (t_raw - t_hi) * 100.0::DOUBLE AS t_err FROM t_b
),
t AS (
  SELECT *, (CASE WHEN t_raw IS NULL THEN NULL
                 WHEN t_p - t_fl > 0.5 THEN t_fl + 1
                 WHEN t_p - t_fl < 0.5 THEN t_fl
                 WHEN t_err > 0 THEN t_fl + 1
                 WHEN t_err < 0 THEN t_fl
                 WHEN t_fl % 2 = 0 THEN t_fl
                 ELSE t_fl + 1 END) / 100.0::DOUBLE AS temperature_c
  FROM t_e
)
SELECT file_path, line_no, review_id, review_date, user_birthday, temperature_c, rating FROM t
