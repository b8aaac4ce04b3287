"""Vertex program against a brute-force search, and text outputs read back."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from conftest import tables
from skarv.graph.model import load_graph
from skarv.plans import graphs, reviews
from skarv.sources.records import REVIEW_COLUMNS, read_records, write_records


def test_least_ancestor_labels_match_a_search(spark):
    base = tables("odd")
    g = load_graph(spark.read.parquet(f"{base}/graph_vertices.parquet"),
                   spark.read.parquet(f"{base}/graph_edges.parquet"))
    vertices = [r.id for r in g.vertices.collect()]
    out = defaultdict(list)
    for e in g.edges.collect():
        out[e.src].append(e.dst)
    want = {v: v for v in vertices}
    for start in sorted(vertices):          # each vertex labels what it reaches
        seen, stack = {start}, [start]
        while stack:
            u = stack.pop()
            for w in out[u]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        for v in seen:
            want[v] = min(want[v], start)
    got = graphs.pregel_vertex_program(spark, base).collect()
    assert {r.vertex_id: r.label for r in got} == want
    assert len({r.supersteps for r in got}) == 1


def test_export_text_reads_back_as_prepared_records(spark, tmp_path):
    base = tables("sf0.001")
    lines = reviews.review_export_text(spark, base, str(tmp_path / "out"))
    prepared = reviews.review_prepare(spark, base)
    fields = F.split(F.col("line"), "\\|", -1)
    back = lines.select(*[fields[i].alias(c) for i, c in enumerate(prepared.columns)])
    want = prepared.select(*[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in prepared.columns])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_review_records_round_trip(spark, tmp_path):
    df = spark.read.parquet(f"{tables('odd')}/reviews.parquet")
    # text fields that are themselves "?" would read back as missing
    df = df.where(~F.exists(F.array(*[F.col(c).cast("string") for c in REVIEW_COLUMNS]), lambda x: x == "?"))
    write_records(df, str(tmp_path / "records"), REVIEW_COLUMNS)
    back = read_records(spark, str(tmp_path / "records"))
    assert back.columns == REVIEW_COLUMNS
    def key(row):
        return tuple("" if v is None else str(v) for v in row)

    assert sorted(back.collect(), key=key) == sorted(df.select(*REVIEW_COLUMNS).collect(), key=key)
