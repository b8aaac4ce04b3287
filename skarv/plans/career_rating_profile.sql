-- Prepared reviews and their mean bound-scaled rating per career.
WITH sample AS (
  SELECT career, r AS row_in_career, review_id, rating FROM (
    SELECT career, review_id, rating,
           row_number() OVER (PARTITION BY career ORDER BY review_id) AS r
    FROM reviews WHERE rating IS NOT NULL)
  WHERE r >= 7 AND (r - 7) % 100 = 0
),
b_ranked AS (
  SELECT rating, row_number() OVER (ORDER BY rating) - 1 AS pos FROM sample WHERE rating IS NOT NULL
),
b AS (
  SELECT c.m,
         (SELECT rating FROM b_ranked WHERE pos = c.m // 100) AS lo,
         (SELECT rating FROM b_ranked WHERE pos = (99 * c.m) // 100) AS hi
  FROM (SELECT count(*) AS m FROM b_ranked) c
),
raw AS (
  SELECT review_id, longitude, latitude, altitude, (CASE WHEN (CASE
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
         (CASE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℉') THEN (CAST(replace(temperature, '℉', '') AS DOUBLE) - 32.0::DOUBLE) / 1.8::DOUBLE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℃') THEN CAST(replace(temperature, '℃', '') AS DOUBLE) END) AS t_raw,
         CASE WHEN rating IS NULL OR b.hi = b.lo THEN NULL ELSE (rating - b.lo) / (b.hi - b.lo) END AS s_raw,
         user_id, (CASE WHEN (CASE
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
  END), '%Y/%m/%d') ELSE user_birthday END) AS user_birthday, nation, career, income
  FROM reviews, b
  WHERE longitude > 8.1461259::DOUBLE AND longitude < 11.1993265::DOUBLE AND latitude > 56.5824856::DOUBLE AND latitude < 57.750511::DOUBLE AND (rating IS NULL OR (b.lo IS NOT NULL AND rating > b.lo AND rating < b.hi))
),
t_a AS (
  SELECT *, t_raw * 100.0::DOUBLE AS t_p, t_raw * 134217729.0::DOUBLE AS t_c FROM raw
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
),
s_a AS (
  SELECT *, s_raw * 100.0::DOUBLE AS s_p, s_raw * 134217729.0::DOUBLE AS s_c FROM t
),
s_b AS (
  SELECT *, s_c - (s_c - s_raw) AS s_hi, floor(s_p) AS s_fl FROM s_a
),
s_e AS (
  SELECT *, (s_hi * 100.0::DOUBLE - s_p) + (s_raw - s_hi) * 100.0::DOUBLE AS s_err FROM s_b
),
s AS (
  SELECT *, (CASE WHEN s_raw IS NULL THEN NULL
                 WHEN s_p - s_fl > 0.5 THEN s_fl + 1
                 WHEN s_p - s_fl < 0.5 THEN s_fl
                 WHEN s_err > 0 THEN s_fl + 1
                 WHEN s_err < 0 THEN s_fl
                 WHEN s_fl % 2 = 0 THEN s_fl
                 ELSE s_fl + 1 END) / 100.0::DOUBLE AS rating_scaled
  FROM s_e
)
SELECT career, count(*) AS reviews, count(rating_scaled) AS rated, avg(rating_scaled) AS mean_scaled
FROM s GROUP BY career
