-- Naive Bayes predictions of the distinct valid test points.
WITH train AS (
  SELECT row_number() OVER () AS rid, label, features
  FROM labeled_points WHERE label IN (0, 1) AND features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16 AND subset = 'train'
),
pts AS (
  SELECT point_id, any_value(subset) AS subset, any_value(label) AS label, any_value(features) AS features
  FROM labeled_points WHERE label IN (0, 1) AND features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16 GROUP BY point_id
),
model AS (
  SELECT label, j, avg(features[j]) AS m, greatest(var_pop(features[j]), 1e-9::DOUBLE) AS v
  FROM train, range(1, 17) r(j) GROUP BY label, j
),
prior AS (SELECT label, ln(count(*) / (SELECT count(*) FROM train)) AS lp FROM train GROUP BY label),
score AS (
  SELECT p.point_id, md.label,
         any_value(pr.lp) + sum(-0.5 * ln(2 * pi() * md.v)
                                - (p.features[md.j] - md.m) * (p.features[md.j] - md.m) / (2 * md.v)) AS s
  FROM pts p CROSS JOIN model md JOIN prior pr ON pr.label = md.label
  GROUP BY p.point_id, md.label
),
scored AS (
  SELECT p.point_id, p.subset, p.label, s0.s AS score0, s1.s AS score1,
         CASE WHEN s1.s IS NOT NULL AND (s0.s IS NULL OR s1.s > s0.s) THEN 1 ELSE 0 END AS prediction
  FROM pts p
  LEFT JOIN score s0 ON s0.point_id = p.point_id AND s0.label = 0
  LEFT JOIN score s1 ON s1.point_id = p.point_id AND s1.label = 1
)
SELECT point_id, label, prediction FROM scored WHERE subset = 'test'
