"""Helpers for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """False for vectors that are null or zero or hold a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def same_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors have the most frequent length; no other length can be compared with it."""
    length = rows.agg(F.mode(F.size(vector))).first()[0]
    return rows.where(F.size(vector) == (length or 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = np.asarray(column.flatten(), dtype=np.float64)
    return flat.reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample(rows: DataFrame, vector: str, size: int) -> np.ndarray:
    """At most ``size`` vectors, spread by hash; the same ones in every run."""
    picked = rows.select(vector).orderBy(F.xxhash64(vector, F.lit(3))).limit(size).toArrow()
    return unit(matrix(picked.column(0))) if picked.num_rows else np.zeros((0, 1))
