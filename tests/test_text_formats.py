"""Points, labelled points and graph lists survive a round trip through their text formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import tables
from skarv.graph.model import load_graph
from skarv.sources.text import (read_edge_list, read_labeled, read_points, read_vertex_list, write_labeled,
                                write_points)


def test_points_round_trip(spark, tmp_path):
    pts = spark.read.parquet(f"{tables('odd')}/points.parquet").where(F.col("features").isNotNull())
    pts = pts.where(~F.exists("features", lambda x: x.isNull()))
    write_points(pts, str(tmp_path / "points"))
    back = read_points(spark, str(tmp_path / "points"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pts.select("point_id", "features").collect()))


def test_labeled_round_trip(spark, tmp_path):
    rows = spark.read.parquet(f"{tables('odd')}/labeled_points.parquet").where(F.col("subset") == "train")
    write_labeled(rows, str(tmp_path / "train"))
    back = read_labeled(spark, str(tmp_path / "train"), subset="train")
    want = sorted((r.label, tuple(r.features)) for r in rows.collect())
    assert sorted((r.label, tuple(r.features)) for r in back.collect()) == want
    assert back.where(F.col("subset") != "train").count() == 0


def test_bad_numbers_read_as_null(spark, tmp_path):
    # made-up malformed lines for the test
    (tmp_path / "p.txt").write_text("1,0.5,x\n2,1.5,2.5\n\n")
    got = {r.point_id: r.features for r in read_points(spark, str(tmp_path / "p.txt")).collect()}
    assert got == {1: [0.5, None], 2: [1.5, 2.5]}


def test_graph_lists_load_like_the_tables(spark, tmp_path):
    v = spark.read.parquet(f"{tables('odd')}/graph_vertices.parquet")
    e = spark.read.parquet(f"{tables('odd')}/graph_edges.parquet")
    v.select("vertex_id").write.text(str(tmp_path / "v"))
    e.select(F.concat_ws("\t", "src", "dst")).write.text(str(tmp_path / "e"))
    g = load_graph(read_vertex_list(spark, str(tmp_path / "v")), read_edge_list(spark, str(tmp_path / "e")))
    want = load_graph(v, e)
    assert sorted(map(tuple, g.edges.collect())) == sorted(map(tuple, want.edges.collect()))
    assert g.vertices.count() == want.vertices.count()
