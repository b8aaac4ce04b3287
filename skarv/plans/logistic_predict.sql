-- Every distinct valid labelled point scored with the stored weights.
WITH pts AS (
  SELECT point_id, any_value(subset) AS subset, any_value(label) AS label, any_value(features) AS features
  FROM labeled_points WHERE label IN (0, 1) AND features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16 GROUP BY point_id
),
z AS (
  SELECT p.point_id, any_value(p.subset) AS subset,
         sum(CASE WHEN w.feature = 0 THEN w.weight ELSE w.weight * p.features[w.feature] END) AS z
  FROM pts p CROSS JOIN weight_start w GROUP BY p.point_id
)
SELECT point_id, subset, z, 1 / (1 + exp(-z)) AS probability, CASE WHEN z > 0 THEN 1 ELSE 0 END AS prediction
FROM z
