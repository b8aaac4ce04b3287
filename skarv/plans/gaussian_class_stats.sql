-- Per class and feature: rows, mean and population variance of the training points.
WITH train AS (
  SELECT row_number() OVER () AS rid, label, features
  FROM labeled_points WHERE label IN (0, 1) AND features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16 AND subset = 'train'
),
n AS (SELECT label, count(*) AS n FROM train GROUP BY label)
SELECT t.label, CAST(j AS INTEGER) AS feature, any_value(n.n) AS n, avg(t.features[j]) AS mean,
       var_pop(t.features[j]) AS variance
FROM train t JOIN n USING (label), range(1, 17) r(j)
GROUP BY t.label, j
