-- Messages per superstep and sending file number in the hop-count run.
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
),
wk AS (SELECT vertex_id AS id, min(worker) AS worker FROM graph_vertices GROUP BY vertex_id)
SELECT CAST(d.hops AS INTEGER) AS step, wk.worker, count(*) AS senders, COALESCE(sum(od.outdeg), 0) AS messages
FROM dist d JOIN wk ON wk.id = d.id LEFT JOIN od ON od.id = d.id
GROUP BY d.hops, wk.worker
HAVING COALESCE(sum(od.outdeg), 0) > 0
