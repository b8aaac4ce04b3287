-- Rows failing each data-quality check.
WITH flags AS (
  SELECT review_id,
         rating IS NULL AS rating_missing,
         COALESCE(rating < 0 OR rating > 100, FALSE) AS rating_out_of_range,
         income IS NULL AS income_missing,
         COALESCE((CASE
    WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(review_date, '0000')
      THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(review_date, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(review_date, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(review_date, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(review_date, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), CASE WHEN regexp_full_match(review_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND NOT starts_with(review_date, '0000') THEN CAST(try_strptime(review_date, '%Y/%m/%d') AS DATE) END) IS NULL AS review_date_unparsed,
         COALESCE((CASE
    WHEN regexp_full_match(user_birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(user_birthday, '0000')
      THEN CAST(try_strptime(user_birthday, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(user_birthday, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(user_birthday, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(user_birthday, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(user_birthday, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), CASE WHEN regexp_full_match(user_birthday, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND NOT starts_with(user_birthday, '0000') THEN CAST(try_strptime(user_birthday, '%Y/%m/%d') AS DATE) END) IS NULL AS birthday_unparsed,
         (CASE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℉') THEN (CAST(replace(temperature, '℉', '') AS DOUBLE) - 32.0::DOUBLE) / 1.8::DOUBLE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℃') THEN CAST(replace(temperature, '℃', '') AS DOUBLE) END) IS NULL AS temperature_unparsed,
         NOT (longitude > 8.1461259::DOUBLE AND longitude < 11.1993265::DOUBLE AND latitude > 56.5824856::DOUBLE AND latitude < 57.750511::DOUBLE) AS outside_box,
         career <> lower(regexp_replace(career, '^\s+|\s+$', '', 'g')) AS career_not_canonical,
         nation <> lower(regexp_replace(nation, '^\s+|\s+$', '', 'g')) AS nation_not_canonical
  FROM reviews
),
totals AS (
  SELECT count(*) AS total_rows,
         count(*) - count(DISTINCT review_id) AS repeated_row,
         count(*) FILTER (WHERE rating_missing) AS rating_missing,
         count(*) FILTER (WHERE rating_out_of_range) AS rating_out_of_range,
         count(*) FILTER (WHERE income_missing) AS income_missing,
         count(*) FILTER (WHERE review_date_unparsed) AS review_date_unparsed,
         count(*) FILTER (WHERE birthday_unparsed) AS birthday_unparsed,
         count(*) FILTER (WHERE temperature_unparsed) AS temperature_unparsed,
         count(*) FILTER (WHERE outside_box) AS outside_box,
         count(*) FILTER (WHERE career_not_canonical) AS career_not_canonical,
         count(*) FILTER (WHERE nation_not_canonical) AS nation_not_canonical
  FROM flags
)
SELECT check_name, failing, total_rows FROM totals
UNPIVOT (failing FOR check_name IN (repeated_row, rating_missing, rating_out_of_range, income_missing,
                                    review_date_unparsed, birthday_unparsed, temperature_unparsed,
                                    outside_box, career_not_canonical, nation_not_canonical))
