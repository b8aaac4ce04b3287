-- Per input file number: vertex and edge rows, raw and loaded.
WITH v AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices),
e AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
),
od AS (SELECT src AS id, count(*) AS outdeg FROM e GROUP BY src),
vw AS (SELECT worker, count(*) AS vertex_rows, count(DISTINCT vertex_id) AS vertices FROM graph_vertices GROUP BY worker),
ew AS (SELECT worker, count(*) AS edge_rows FROM graph_edges GROUP BY worker),
lw AS (
  SELECT worker, count(*) AS edges
  FROM (SELECT DISTINCT worker, src, dst FROM graph_edges) g
  WHERE EXISTS (SELECT 1 FROM e WHERE e.src = g.src AND e.dst = g.dst)
  GROUP BY worker
),
workers AS (SELECT worker FROM vw UNION SELECT worker FROM ew)
SELECT w.worker, COALESCE(vw.vertex_rows, 0) AS vertex_rows, COALESCE(vw.vertices, 0) AS vertices,
       COALESCE(ew.edge_rows, 0) AS edge_rows, COALESCE(lw.edges, 0) AS edges
FROM workers w LEFT JOIN vw USING (worker) LEFT JOIN ew USING (worker) LEFT JOIN lw USING (worker)
