-- Vertices per out-degree and per in-degree value.
WITH v AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices),
e AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
),
od AS (SELECT src AS id, count(*) AS outdeg FROM e GROUP BY src),
deg AS (
  SELECT v.id, COALESCE(o.n, 0) AS out_degree, COALESCE(i.n, 0) AS in_degree
  FROM v
  LEFT JOIN (SELECT src, count(*) AS n FROM e GROUP BY src) o ON o.src = v.id
  LEFT JOIN (SELECT dst, count(*) AS n FROM e GROUP BY dst) i ON i.dst = v.id
)
SELECT 'out' AS direction, out_degree AS degree, count(*) AS vertices FROM deg GROUP BY out_degree
UNION ALL
SELECT 'in', in_degree, count(*) FROM deg GROUP BY in_degree
