-- Mean of the valid rows assigned to each starting centre.
WITH centers AS (SELECT component + 1 AS cluster, mean FROM mixture_start),
rows_ AS (SELECT row_number() OVER () AS rid, point_id, features FROM points WHERE features IS NOT NULL AND len(features) = 68 AND list_count(features) = 68),
dist AS (
  SELECT r.rid, r.point_id, c.cluster,
         list_sum(list_transform(range(1, 69), lambda j: (r.features[j] - c.mean[j]) * (r.features[j] - c.mean[j]))) AS distance
  FROM rows_ r CROSS JOIN centers c
),
nearest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance, cluster) AS k FROM dist)
  WHERE k = 1
),
coords AS (
  SELECT n.cluster, j, avg(r.features[j]) AS m
  FROM nearest n JOIN rows_ r USING (rid), range(1, 69) t(j) GROUP BY n.cluster, j
)
SELECT c.cluster, (SELECT count(*) FROM nearest n WHERE n.cluster = c.cluster) AS n, list(c.m ORDER BY c.j) AS center
FROM coords c GROUP BY c.cluster
