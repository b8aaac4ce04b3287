-- Training points per class and their share.
WITH train AS (
  SELECT row_number() OVER () AS rid, label, features
  FROM labeled_points WHERE label IN (0, 1) AND features IS NOT NULL AND len(features) = 16 AND list_count(features) = 16 AND subset = 'train'
)
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM train GROUP BY label
