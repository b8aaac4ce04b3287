"""Segments of reviewers by where they review, how they rate and what they earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skarv.learn import kmeans
from skarv.plans.reviews import outlier_filter, reviews
from skarv.session import Materialized, scratch_path
from skarv.sources.models import load_model, save_model

TRAITS = ["longitude", "latitude", "rating", "income"]
SEGMENTS = 6


def reviewers(kept: DataFrame) -> DataFrame:
    """Each user's mean traits over different reviews; users without one of them are left out."""
    means = kept.dropDuplicates(["review_id"]).groupBy("user_id").agg(*(F.avg(c).alias(c) for c in TRAITS))
    return means.dropna(subset=TRAITS)


def _scaled(ranges: dict[str, tuple[float, float]]):
    """Traits on the unit range; 0 where all users are equal."""
    return F.array(*(F.round((F.col(c) - lo) / (hi - lo), 12) if hi > lo else F.lit(0.0)
                     for c, (lo, hi) in ((c, ranges[c]) for c in TRAITS)))


def train_segments(users: DataFrame, model_dir: str, seed: int = 42) -> None:
    """Fit the segments and store their centres and the traits' ranges under ``model_dir``."""
    spark = users.sparkSession
    found = users.agg(*(F.struct(F.min(c), F.max(c)).alias(c) for c in TRAITS)).first()
    ranges = {c: tuple(found[c]) for c in TRAITS if found[c][0] is not None}
    centers = []
    if ranges:
        points = users.select("user_id", _scaled(ranges).alias("features")).persist()
        centers = kmeans.settled(points, kmeans.spread_centers(points, SEGMENTS, seed, "user_id"), "user_id")
        points.unpersist()
    save_model(kmeans.centers_table(spark, centers), f"{model_dir}/centers")
    save_model(spark.createDataFrame([(c, *r) for c, r in ranges.items()], "trait string, low double, high double"),
               f"{model_dir}/ranges")


def place_reviewers(users: DataFrame, model_dir: str) -> DataFrame:
    """``users`` with the ``segment`` whose centre is nearest; null if the model was fitted on nobody."""
    spark = users.sparkSession
    centers = kmeans.centers_from_table(load_model(spark, f"{model_dir}/centers"))
    if not centers:
        return users.withColumn("segment", F.lit(None).cast("int"))
    ranges = {r["trait"]: (r["low"], r["high"]) for r in load_model(spark, f"{model_dir}/ranges").collect()}
    return users.withColumn("_at", _scaled(ranges)).withColumn(
        "segment", kmeans.nearest_center(F.col("_at"), centers)).drop("_at")


def reviewer_segments(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each reviewer's mean place, rating and income, and one of six segments."""
    model_dir = model_dir or scratch_path(spark, "segments")
    users = Materialized(spark, "reviewers").write(reviewers(outlier_filter(reviews(spark, base_dir))))
    train_segments(users, model_dir)
    return place_reviewers(users, model_dir)
