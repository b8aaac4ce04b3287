"""Hand-computed cases for the review, learning and graph jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import write_reviews, write_table
from skarv.functions.numbers import round_half_even
from skarv.plans import graphs, learning, reviews


def test_systematic_sample_keeps_every_hundredth_from_seven(spark, table_dir):
    rows = [{"review_id": f"R{i:05d}", "career": "teacher"} for i in range(1, 251)]
    rows += [{"review_id": "R00001", "career": "Teacher"}]  # a case variant is its own group
    base = write_reviews(spark, table_dir, rows)
    got = reviews.career_systematic_sample(spark, base).orderBy("row_in_career").collect()
    assert [(r.career, r.row_in_career, r.review_id) for r in got] == [
        ("teacher", 7, "R00007"), ("teacher", 107, "R00107"), ("teacher", 207, "R00207")]


def test_quantile_bounds_and_trim(spark, table_dir):
    rows = [{"review_id": f"R{i:03d}", "rating": float(i)} for i in range(1, 101)]
    rows += [{"review_id": "R999", "rating": None}]
    base = write_reviews(spark, table_dir, rows)
    b = reviews.rating_quantile_bounds(spark, base).first()
    assert (b.n, b.lo, b.hi) == (100, 2.0, 100.0)
    kept = reviews.rating_outlier_filter(spark, base).select("rating").collect()
    values = sorted((r.rating for r in kept), key=lambda v: -1 if v is None else v)
    assert values == [None] + [float(v) for v in range(3, 100)]


def test_bounds_of_an_empty_table_are_null(spark, table_dir):
    base = write_reviews(spark, table_dir, [{"review_id": "R1", "rating": None}])
    b = reviews.rating_quantile_bounds(spark, base).first()
    assert (b.n, b.lo, b.hi) == (0, None, None)
    assert reviews.rating_outlier_filter(spark, base).count() == 1


@pytest.mark.parametrize("text, expected, day", [
    ("2018-3-7", "2018/03/07", "2018-03-07"),
    ("March 4,1980", "1980/03/04", "1980-03-04"),
    ("MARCH 07,2018", "2018/03/07", "2018-03-07"),
    ("2016-2-29", "2016/02/29", "2016-02-29"),
    ("2017-2-30", "2017-2-30", None),
    ("Febuary 3,2016", "Febuary 3,2016", None),
    ("2018/03/07", "2018/03/07", "2018-03-07"),
    ("3/7/2018", "3/7/2018", None),
    ("2018-3-7\n", "2018-3-7\n", None),
    ("0000-00-00", "0000-00-00", None),
    ("", "", None),
    (None, None, None),
])
def test_date_normalisation(spark, table_dir, text, expected, day):
    base = write_reviews(spark, table_dir, [{"review_id": "R1", "review_date": text}])
    r = reviews.normalize_review_dates(spark, base).first()
    assert r.review_date == expected
    assert (None if r.review_day is None else r.review_day.isoformat()) == day


@pytest.mark.parametrize("text, celsius", [
    ("68.0℉", 20.0), ("68℉", 20.0), ("20.5℃", 20.5), ("-40℉", -40.0), ("100.4℉", 38.0),
    (" -0.7℃ ", None), ("34.0 F", None), ("13.5", None), ("", None), ("n/a", None), ("20.5℃\n", None),
])
def test_temperature(spark, table_dir, text, celsius):
    base = write_reviews(spark, table_dir, [{"review_id": "R1", "temperature": text}])
    assert reviews.normalize_temperature(spark, base).first().temperature_c == celsius


@pytest.mark.parametrize("x, expected", [
    (0.015, 0.01), (0.125, 0.12), (0.375, 0.38), (2.675, 2.67), (0.135, 0.14), (1.115, 1.11),
    (-2.675, -2.67), (0.5, 0.5), (1.0, 1.0), (None, None),
])
def test_round_half_even_on_the_binary_value(spark, x, expected):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(round_half_even(F.col("x"), 2).alias("r")).first().r == expected


def test_minmax_scale_guards_a_zero_range(spark, table_dir):
    base = write_reviews(spark, table_dir, [{"review_id": "R1", "rating": 5.0}, {"review_id": "R2", "rating": 5.0},
                                            {"review_id": "R3", "rating": None}])
    assert {r.rating_scaled for r in reviews.minmax_rating(spark, base).collect()} == {None}


DONORS = [(1.0, 0.1), (2.0, 0.2), (3.0, 0.3), (10.0, 1.0)]


def _site_rows(gaps):
    rows = [{"review_id": f"D{i}", "income": inc, "rating": rt} for i, (inc, rt) in enumerate(DONORS)]
    rows += [{"review_id": f"G{i}", "income": inc, "rating": None} for i, inc in enumerate(gaps)]
    rows += [{"review_id": "X1", "income": 5.0, "rating": None, "altitude": 99.0}]  # a site without donors
    return rows


def test_gaussian_stats_use_population_variance(spark, table_dir):
    rows = [(1, 0, [1.0] * 16, "train"), (2, 0, [3.0] * 16, "train"), (3, 0, [3.0] * 15, "train"),
            (4, 2, [9.0] * 16, "train")]
    base = write_table(spark, table_dir, "labeled_points", rows,
                       "point_id long, label int, features array<double>, subset string")
    got = learning.gaussian_class_stats(spark, base).collect()
    assert len(got) == 16
    assert all((r.label, r.n, r.mean, r.variance) == (0, 2, 2.0, 1.0) for r in got)


def test_hop_counts(spark, table_dir):
    write_table(spark, table_dir, "graph_vertices", [("0", 0), ("1", 0), ("2", 1), ("3", 1)],
                "vertex_id string, worker int")
    base = write_table(spark, table_dir, "graph_edges", [("0", "1", 0), ("1", "2", 0), ("1", "2", 1)],
                       "src string, dst string, worker int")
    got = {r.vertex_id: r.hops for r in graphs.shortest_paths(spark, base).collect()}
    assert got == {"0": 0, "1": 1, "2": 2, "3": None}


def test_hop_counts_without_the_source(spark, table_dir):
    write_table(spark, table_dir, "graph_vertices", [("1", 0), ("2", 0)], "vertex_id string, worker int")
    base = write_table(spark, table_dir, "graph_edges", [("1", "2", 0)], "src string, dst string, worker int")
    assert {r.hops for r in graphs.shortest_paths(spark, base).collect()} == {None}
    steps = graphs.sssp_superstep_counts(spark, base).collect()
    assert [(s.step, s.active, s.newly_reached, s.messages) for s in steps] == [(0, 2, 0, 0)]
