"""Model tables: every learner's model is a small Parquet table.

A saved model can be loaded to score new data or to warm-start training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KMEANS_SCHEMA = "cluster int, center array<double>"
MIXTURE_SCHEMA = "component int, weight double, mean array<double>, cov array<array<double>>"
CLASS_COUNTS_SCHEMA = "label int, n long"
GAUSSIANS_SCHEMA = "label int, feature int, mean double, variance double"
WEIGHTS_SCHEMA = "feature int, weight double"


def save_model(model: DataFrame, path: str) -> None:
    """Write a model table, replacing an earlier one at ``path``."""
    model.coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
