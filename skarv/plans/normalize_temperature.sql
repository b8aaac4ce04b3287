-- Temperatures as Celsius numbers; Fahrenheit converted and rounded to two decimals.
WITH raw AS (
  SELECT review_id, temperature, (CASE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℉') THEN (CAST(replace(temperature, '℉', '') AS DOUBLE) - 32.0::DOUBLE) / 1.8::DOUBLE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℃') THEN CAST(replace(temperature, '℃', '') AS DOUBLE) END) AS t_raw, regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?℉') AS is_f
  FROM reviews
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
                 ELSE t_fl + 1 END) / 100.0::DOUBLE AS t_round
  FROM t_e
)
SELECT review_id, temperature, CASE WHEN is_f THEN t_round ELSE t_raw END AS temperature_c FROM t
