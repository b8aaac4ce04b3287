-- The least id among the vertices pointing to each vertex.
WITH v AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices),
e AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
),
od AS (SELECT src AS id, count(*) AS outdeg FROM e GROUP BY src)
SELECT v.id AS vertex_id, m.min_in
FROM v LEFT JOIN (SELECT dst, min(src) AS min_in FROM e GROUP BY dst) m ON m.dst = v.id
