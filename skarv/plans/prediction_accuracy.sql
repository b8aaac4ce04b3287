-- Held-out accuracy of naive Bayes and logistic regression.
WITH train AS (
  SELECT row_number() OVER () AS rid, label, features
  FROM labeled_points WHERE label IN (0, 1) AND features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16 AND subset = 'train'
),
pts AS (
  SELECT point_id, any_value(subset) AS subset, any_value(label) AS label, any_value(features) AS features
  FROM labeled_points WHERE label IN (0, 1) AND features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16 GROUP BY point_id
),
z0 AS (
  SELECT t.rid, any_value(t.label) AS y,
         sum(CASE WHEN w.feature = 0 THEN w.weight ELSE w.weight * t.features[w.feature] END) AS z
  FROM train t CROSS JOIN weight_start w GROUP BY t.rid
),
w1 AS (
  SELECT w.feature,
         any_value(w.weight) + 1e-6::DOUBLE * sum((z0.y - CASE WHEN z0.z >= 0 THEN 1 / (1 + exp(-z0.z))
                                                            ELSE exp(z0.z) / (1 + exp(z0.z)) END)
                                       * CASE WHEN w.feature = 0 THEN 1.0::DOUBLE ELSE t.features[w.feature] END) AS weight
  FROM z0 JOIN train t USING (rid) CROSS JOIN weight_start w
  GROUP BY w.feature
),
z1 AS (
  SELECT t.rid, any_value(t.label) AS y,
         sum(CASE WHEN w.feature = 0 THEN w.weight ELSE w.weight * t.features[w.feature] END) AS z
  FROM train t CROSS JOIN w1 w GROUP BY t.rid
),
ll AS (
  SELECT (SELECT count(*) FROM train) AS n,
         (SELECT sum(y * z - (greatest(z, 0) + ln(1 + exp(-abs(z))))) FROM z0) AS ll_old,
         (SELECT sum(y * z - (greatest(z, 0) + ln(1 + exp(-abs(z))))) FROM z1) AS ll_new
),
zt AS (
  SELECT p.point_id, any_value(p.label) AS label,
         sum(CASE WHEN w.feature = 0 THEN w.weight ELSE w.weight * p.features[w.feature] END) AS z
  FROM pts p CROSS JOIN w1 w WHERE p.subset = 'test' GROUP BY p.point_id
),
lr AS (SELECT point_id, label, CASE WHEN z > 0 THEN 1 ELSE 0 END AS prediction FROM zt),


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
),
preds AS (
  SELECT 'naive_bayes' AS model, label, prediction FROM scored WHERE subset = 'test'
  UNION ALL
  SELECT 'logistic', label, prediction FROM lr
)
SELECT m.model, count(b.label) AS test_points, count(*) FILTER (WHERE b.label = b.prediction) AS correct,
       CASE WHEN count(b.label) > 0 THEN count(*) FILTER (WHERE b.label = b.prediction) / count(b.label) END AS accuracy
FROM (VALUES ('naive_bayes'), ('logistic')) m(model) LEFT JOIN preds b ON b.model = m.model
GROUP BY m.model
