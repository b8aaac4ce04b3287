-- PageRank after ten synchronous iterations, damping 0.85, sink mass dropped.
WITH v AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices),
e AS (
  SELECT DISTINCT src, dst FROM graph_edges
  WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)
),
od AS (SELECT src AS id, count(*) AS outdeg FROM e GROUP BY src),
r0 AS (SELECT id, 1.0::DOUBLE / (SELECT count(*) FROM v) AS rank FROM v),
r1 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r0 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r2 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r1 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r3 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r2 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r4 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r3 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r5 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r4 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r6 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r5 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r7 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r6 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r8 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r7 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r9 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r8 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
),
r10 AS (
  SELECT v.id, 0.15::DOUBLE / (SELECT count(*) FROM v) + 0.85::DOUBLE * COALESCE(c.inflow, 0) AS rank
  FROM v LEFT JOIN (SELECT e.dst, sum(p.rank / od.outdeg) AS inflow
                    FROM e JOIN r9 p ON p.id = e.src JOIN od ON od.id = e.src GROUP BY e.dst) c
    ON c.dst = v.id
)
SELECT id AS vertex_id, rank FROM r10
