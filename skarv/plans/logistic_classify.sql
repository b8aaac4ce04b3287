-- Test points predicted with the weights after one step (the likelihood test stops after one).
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
lr AS (SELECT point_id, label, CASE WHEN z > 0 THEN 1 ELSE 0 END AS prediction FROM zt)
SELECT point_id, label, prediction FROM lr
