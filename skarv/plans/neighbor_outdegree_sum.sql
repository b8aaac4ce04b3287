-- Each vertex sends its out-degree along its out-edges; receivers sum.
WITH v AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices),
e AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
),
od AS (SELECT src AS id, count(*) AS outdeg FROM e GROUP BY src),
got AS (SELECT e.dst, count(*) AS messages, sum(od.outdeg) AS msg_sum FROM e JOIN od ON od.id = e.src GROUP BY e.dst)
SELECT v.id AS vertex_id, COALESCE(got.messages, 0) AS messages, got.msg_sum
FROM v LEFT JOIN got ON got.dst = v.id
