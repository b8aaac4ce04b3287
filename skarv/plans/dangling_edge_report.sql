-- Distinct edges naming an unlisted vertex, which end is missing, and their rows.
WITH v AS (SELECT DISTINCT vertex_id AS id FROM graph_vertices)
SELECT src, dst,
       CASE WHEN src NOT IN (SELECT id FROM v) AND dst NOT IN (SELECT id FROM v) THEN 'both'
            WHEN src NOT IN (SELECT id FROM v) THEN 'src' ELSE 'dst' END AS missing,
       count(*) AS edge_rows
FROM graph_edges
WHERE src NOT IN (SELECT id FROM v) OR dst NOT IN (SELECT id FROM v)
GROUP BY src, dst
