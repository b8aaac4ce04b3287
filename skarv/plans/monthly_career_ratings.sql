-- Reviews and mean present rating per month of review and career.
WITH d AS (SELECT career, rating, COALESCE((CASE
    WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(review_date, '0000')
      THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(review_date, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(review_date, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(review_date, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(review_date, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), CASE WHEN regexp_full_match(review_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND NOT starts_with(review_date, '0000') THEN CAST(try_strptime(review_date, '%Y/%m/%d') AS DATE) END) AS review_day FROM reviews)
SELECT CAST(date_trunc('month', review_day) AS DATE) AS month, career, count(*) AS reviews,
       count(rating) AS rated, avg(rating) AS mean_rating
FROM d WHERE review_day IS NOT NULL GROUP BY ALL
