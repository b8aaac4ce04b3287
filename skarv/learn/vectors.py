"""Validity of feature vectors and vector arithmetic as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_vector(col: str, dim: int) -> Column:
    """A non-null array of exactly ``dim`` non-null values."""
    c = F.col(col)
    return (c.isNotNull() & (F.size(c) == F.lit(dim))
            & ~F.exists(c, lambda x: x.isNull()))


def valid_labeled(df: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Rows with label 0 or 1 and a valid vector."""
    return df.where(F.col("label").isin(0, 1) & valid_vector(features, dim))


def dot(features: Column, weights: Sequence[float], intercept: float = 0.0) -> Column:
    """``intercept + sum_i weights[i] * features[i]`` with the weights as literals."""
    terms = [features[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    total = F.lit(float(intercept))
    for t in terms:
        total = total + t
    return total
