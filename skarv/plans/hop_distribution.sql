-- Vertices at each hop distance from vertex 0, and the unreachable ones.
WITH RECURSIVE v AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices),
e AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
),
od AS (SELECT src AS id, count(*) AS outdeg FROM e GROUP BY src),
dist(id, hops) USING KEY (id) AS (
  SELECT id, 0 AS hops FROM v WHERE id = '0'
  UNION
  SELECT e.dst AS id, min(d.hops) + 1 AS hops
  FROM dist d JOIN e ON e.src = d.id
  WHERE e.dst NOT IN (SELECT id FROM recurring.dist)
  GROUP BY e.dst
)
SELECT CAST(d.hops AS INTEGER) AS hops, count(*) AS vertices FROM v LEFT JOIN dist d ON d.id = v.id GROUP BY d.hops
