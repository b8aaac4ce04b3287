-- Review and birth dates as yyyy/MM/dd text and as dates.
SELECT review_id,
       (CASE WHEN (CASE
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
  END), '%Y/%m/%d') ELSE user_birthday END) AS user_birthday,
       COALESCE((CASE
    WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(review_date, '0000')
      THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(review_date, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(review_date, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(review_date, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(review_date, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(review_date, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), CASE WHEN regexp_full_match(review_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND NOT starts_with(review_date, '0000') THEN CAST(try_strptime(review_date, '%Y/%m/%d') AS DATE) END) AS review_day,
       COALESCE((CASE
    WHEN regexp_full_match(user_birthday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(user_birthday, '0000')
      THEN CAST(try_strptime(user_birthday, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(user_birthday, '[A-Za-z]+ [0-9]{1,2},[0-9]{4}') AND NOT suffix(user_birthday, ',0000')
         AND list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) IS NOT NULL
      THEN CAST(try_strptime(regexp_extract(user_birthday, ',([0-9]{4})$', 1) || '-'
             || CAST(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(user_birthday, '^([A-Za-z]+) ', 1))) AS VARCHAR) || '-'
             || regexp_extract(user_birthday, ' ([0-9]{1,2}),', 1), '%Y-%m-%d') AS DATE)
  END), CASE WHEN regexp_full_match(user_birthday, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND NOT starts_with(user_birthday, '0000') THEN CAST(try_strptime(user_birthday, '%Y/%m/%d') AS DATE) END) AS birth_day
FROM reviews
