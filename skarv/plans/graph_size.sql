-- One-row profile of the raw and loaded graph.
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
SELECT (SELECT count(*) FROM graph_vertices) AS vertex_rows,
       (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM graph_edges) AS edge_rows,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM deg WHERE out_degree = 0 AND in_degree = 0) AS isolated,
       (SELECT count(*) FROM deg WHERE out_degree = 0) AS sinks,
       (SELECT count(*) FROM graph_edges WHERE src NOT IN (SELECT id FROM v) OR dst NOT IN (SELECT id FROM v)) AS bad_edge_rows
