-- Per superstep of the hop-count run: computing, newly reached and messages.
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
f AS (
  SELECT d.hops AS s, count(*) AS newly, COALESCE(sum(od.outdeg), 0) AS msgs
  FROM dist d LEFT JOIN od ON od.id = d.id GROUP BY d.hops
),
act AS (SELECT d.hops + 1 AS s, count(DISTINCT e.dst) AS active FROM dist d JOIN e ON e.src = d.id GROUP BY d.hops),
steps AS (SELECT range AS s FROM range(0, (SELECT COALESCE(max(s), 0) FROM act) + 1))
SELECT CAST(steps.s AS INTEGER) AS step,
       CASE WHEN steps.s = 0 THEN (SELECT count(*) FROM v) ELSE COALESCE(act.active, 0) END AS active,
       COALESCE(f.newly, 0) AS newly_reached, COALESCE(f.msgs, 0) AS messages
FROM steps LEFT JOIN f ON f.s = steps.s LEFT JOIN act ON act.s = steps.s
WHERE (SELECT count(*) FROM v) > 0
