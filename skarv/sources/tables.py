"""Reading the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Only the columns a plan uses are read: Catalyst prunes the scan's
    ``ReadSchema`` and pushes filters into it.
    """
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
