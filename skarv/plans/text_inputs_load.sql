WITH
points_lines AS (
    SELECT features IS NOT NULL AND len(features) = 68
               AND len(list_filter(features, lambda x: x IS NULL)) = 0 AS valid,
           features
    FROM points
),
labeled_lines AS (
    SELECT label IN (0, 1) AND features IS NOT NULL AND len(features) = 16
               AND len(list_filter(features, lambda x: x IS NULL)) = 0 AS valid,
           features
    FROM labeled_points
),
edge_lines AS (
    SELECT src, dst,
           src IN (SELECT vertex_id FROM graph_vertices) AND dst IN (SELECT vertex_id FROM graph_vertices) AS valid
    FROM graph_edges
)
SELECT 'points' AS source, count(*) AS lines, count(*) FILTER (NOT coalesce(valid, false)) AS rejected,
       count(*) FILTER (valid) AS loaded, sum(list_sum(features)) FILTER (valid) AS value_sum
FROM points_lines
UNION ALL
SELECT 'labeled_points', count(*), count(*) FILTER (NOT coalesce(valid, false)),
       count(*) FILTER (valid), sum(list_sum(features)) FILTER (valid)
FROM labeled_lines
UNION ALL
SELECT 'vertices', count(*), 0, count(DISTINCT vertex_id), NULL FROM graph_vertices
UNION ALL
SELECT 'edges', count(*), count(*) FILTER (NOT valid), count(DISTINCT (src, dst)) FILTER (valid), NULL
FROM edge_lines
