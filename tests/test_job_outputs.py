"""Jobs that deliver files write them, and what they write reads back."""

from __future__ import annotations

from pathlib import Path

from conftest import tables
from skarv.plans import graphs, learning, reviews
from skarv.sources.models import load_model


def written(path) -> bool:
    return (Path(path) / "_SUCCESS").exists()


def test_learning_jobs_save_models(spark, tmp_path):
    base = tables("sf0.01")
    _, acc = learning.naive_bayes_job(spark, base, str(tmp_path / "nb"))
    assert 0 <= acc <= 1 and written(tmp_path / "nb" / "class_counts") and written(tmp_path / "nb" / "gaussians")
    _, trace, acc = learning.logistic_job(spark, base, str(tmp_path / "lr"))
    assert len(trace) == 1 and written(tmp_path / "lr" / "weights_step_1")
    labels = learning.kmeans_job(spark, base, str(tmp_path / "km"))
    model = load_model(spark, str(tmp_path / "km" / "model"))
    assert model.count() == 6 and written(tmp_path / "km" / "centers_iter_10") and labels.count() > 0
    learning.gmm_job(spark, base, str(tmp_path / "gmm"))
    assert load_model(spark, str(tmp_path / "gmm" / "model")).count() == 6
    learning.quarantine_invalid_points(spark, tables("odd"), str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "bad" / "points")).count() > 0


def test_graph_jobs_write_results(spark, tmp_path):
    base = tables("sf0.001")
    g = graphs.graph_load_job(spark, base, str(tmp_path / "graph"))
    assert written(tmp_path / "graph" / "vertices") and written(tmp_path / "graph" / "quarantine")
    ranks = graphs.pagerank_job(spark, base, str(tmp_path / "pr"))
    assert spark.read.text(str(tmp_path / "pr")).count() == ranks.count() == g.vertices.count()
    hops = graphs.shortest_paths_job(spark, base, str(tmp_path / "sp"))
    assert spark.read.text(str(tmp_path / "sp")).count() == hops.count()
