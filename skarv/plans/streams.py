"""Streaming jobs run over the landed feed table until it is fully read.

Each run gets a fresh folder under the shared checkpoint folder for its
checkpoints and output tables.  Rerunning a job with the same folder
resumes it instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skarv.session import scratch_path
from skarv.sources.tables import read_table
from skarv.streaming import feed as stream


def landed(base_dir: str) -> str:
    """The landed feed files under ``base_dir`` as a streaming source path."""
    return os.path.join(base_dir, "review_feed*.parquet")


def feed_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid landed lines appended to a review store, bad lines quarantined."""
    return stream.ingest(spark, landed(base_dir), out_dir or scratch_path(spark, "feed_stream_ingest"))


def feed_stream_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The review table with every arriving line merged by review_id."""
    target = read_table(spark, base_dir, "reviews")
    return stream.upsert(spark, target, landed(base_dir), out_dir or scratch_path(spark, "feed_stream_upsert"))


def feed_stream_career_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running lines, reviews and mean rating per career."""
    return stream.career_counts(spark, landed(base_dir), out_dir or scratch_path(spark, "feed_stream_counts"))


def feed_stream_standardize(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arriving lines inside the box with normalised dates and temperatures."""
    return stream.standardize(spark, landed(base_dir), out_dir or scratch_path(spark, "feed_stream_standardize"))


def feed_stream_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """First arrival of each distinct valid line and its number of copies."""
    return stream.first_arrivals(spark, landed(base_dir), out_dir or scratch_path(spark, "feed_stream_dedup"))


def feed_stream_daily_reviews_watermarked(spark: SparkSession, base_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """Reviews per review day, without lines received over thirty days after it."""
    return stream.daily_reviews(spark, landed(base_dir),
                                out_dir or scratch_path(spark, "feed_stream_daily"))
