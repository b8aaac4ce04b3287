"""Vertex programs against plain loops over small graphs."""

import random
import re
from collections import defaultdict

import pytest

from conftest import tables
from skarv.graph.model import Graph
from skarv.plans import graphs


def peeled(vertices, edges):
    """Core numbers by removing a vertex of least degree again and again."""
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    degree = {v: len(near[v]) for v in vertices}
    core, k = {}, 0
    while degree:
        v = min(degree, key=degree.get)
        k = max(k, degree.pop(v))
        core[v] = k
        for u in near[v]:
            if u in degree:
                degree[u] -= 1
    return {v: (len(near[v]), core[v]) for v in vertices}


@pytest.fixture(scope="module")
def small(spark):
    """An invented graph: dense and loose parts, a hub, a self-loop, opposite edges, isolated vertices."""
    rng = random.Random(2)
    ids = [str(i) for i in range(80)]
    edges = {(a, b) for a in ids[:12] for b in ids[:12] if rng.random() < 0.6}
    edges |= {(rng.choice(ids[:70]), rng.choice(ids[:70])) for _ in range(120)}
    edges |= {("20", i) for i in ids[:60]} | {("1", "2"), ("2", "1"), ("5", "5")}
    return Graph(spark.createDataFrame([(i,) for i in ids], "id string"),
                 spark.createDataFrame(sorted(edges), "src string, dst string"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_core_numbers_of_the_tables(spark, name):
    got = {r.vertex_id: (r.neighbours, r.core) for r in graphs.core_numbers(spark, tables(name)).collect()}
    assert got == peeled(got, [tuple(e) for e in graphs.graph(spark, tables(name)).edges.collect()])
