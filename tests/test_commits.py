"""Versioned tables survive a stop between writing and committing; vertex programs never end early unnoticed."""

import pytest
from pyspark.sql import functions as F

from skarv.graph.components import connected_nodes
from skarv.graph.model import Graph
from skarv.graph.pregel import pregel


def _hops(spark, length, **limit):
    chain = Graph(spark.range(length).select(F.col("id").cast("string").alias("id")),
                  spark.range(length - 1).select(F.col("id").cast("string").alias("src"),
                                                 (F.col("id") + 1).cast("string").alias("dst")))
    start = F.when(F.col("id") == "0", F.lit(0)).cast("long")
    return pregel(chain, start, lambda v: v + 1, F.min, lambda v, m: F.least(v, m), **limit)


def test_a_chain_is_followed_to_its_end_or_the_limit_is_reported(spark):
    run = _hops(spark, 6)
    assert {r["id"]: r["value"] for r in run.state.collect()} == {str(i): i for i in range(6)}
    with pytest.raises(RuntimeError, match="still being sent"):
        _hops(spark, 6, max_steps=3)


def test_components_of_paths_hubs_and_loops(spark):
    # A path in mixed order, a hub, a self-loop and edges without an end.
    edges = [(5, 9), (9, 2), (2, 7), (7, 4)] + [(100, i) for i in range(101, 130)] + [(50, 50), (None, 1), (3, None)]
    found = {r["node"]: r["component"] for r in connected_nodes(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys((2, 4, 5, 7, 9), 2), **dict.fromkeys(range(100, 130), 100), 50: 50}


def test_connected_parts_of_the_loaded_graph(spark):
    from conftest import tables
    from skarv.plans import graphs
    got = {r.vertex_id: r for r in graphs.connected_components(spark, tables("sf0.001")).collect()}
    g = graphs.graph(spark, tables("sf0.001"))
    part = {r.id: r.id for r in g.vertices.collect()}
    edges = [(r.src, r.dst) for r in g.edges.collect()]
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(part[a], part[b])
            changed |= part[a] != part[b]
            part[a] = part[b] = least
    assert {k: r.component_id for k, r in got.items()} == part
    assert all(r.component_size == list(part.values()).count(r.component_id) for r in list(got.values())[:50])
