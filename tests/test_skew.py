"""A career holding a third of all rows is spread over many tasks and still sampled exactly."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import write_reviews
from skarv.operators.ranking import range_chunks
from skarv.plans import reviews


def skewed_rows():
    rows = [{"review_id": f"R{i:06d}", "career": "engineer"} for i in range(3000)]
    rows += [{"review_id": f"S{i:06d}", "career": f"career{i % 40}"} for i in range(6000)]
    rows += [{"review_id": f"T{i:06d}", "career": "engineer "} for i in range(9)]  # a spelling variant
    return rows


def test_hot_group_is_cut_into_many_chunks(spark, table_dir):
    base = write_reviews(spark, table_dir, skewed_rows())
    df = reviews.reviews(spark, base)
    sizes = (range_chunks(df, ["career"], ["review_id"], chunks=12)
             .where(F.col("career") == "engineer").groupBy("_chunk").count().collect())
    assert len(sizes) >= 3
    assert max(r["count"] for r in sizes) < 3000 * 0.6


def test_sample_of_a_hot_group_matches_a_window(spark, table_dir):
    base = write_reviews(spark, table_dir, skewed_rows())
    got = {(r.career, r.row_in_career, r.review_id)
           for r in reviews.career_systematic_sample(spark, base).collect()}
    numbered = reviews.reviews(spark, base).withColumn(
        "r", F.row_number().over(Window.partitionBy("career").orderBy("review_id")))
    want = {(r.career, r.r, r.review_id)
            for r in numbered.where((F.col("r") >= 7) & ((F.col("r") - 7) % 100 == 0)).collect()}
    assert got == want
    assert sum(1 for c, _, _ in got if c == "engineer") == (3000 - 7) // 100 + 1
    assert sum(1 for c, _, _ in got if c == "engineer ") == 1
