"""Gaussian naive Bayes with population variances.

Training is one aggregate per class: the count, and per feature the mean and
the population variance (sum of squared deviations over n).  Scoring works in
log space, ``ln prior + sum_j ln N(x_j; mean, var)``, so products of many
small densities never underflow; a variance below a floor counts as the floor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skarv.sources.models import CLASS_COUNTS_SCHEMA, GAUSSIANS_SCHEMA

VARIANCE_FLOOR = 1e-9
LABELS = (0, 1)


@dataclass
class GaussianNB:
    counts: dict[int, int]
    means: dict[int, list[float]]
    variances: dict[int, list[float]]

    @property
    def total(self) -> int:
        return sum(self.counts.values())

    def counts_table(self, spark: SparkSession) -> DataFrame:
        rows = [(y, n) for y, n in sorted(self.counts.items())]
        return spark.createDataFrame(rows, CLASS_COUNTS_SCHEMA)

    def gaussians_table(self, spark: SparkSession) -> DataFrame:
        rows = [(y, j + 1, m, v) for y in sorted(self.means)
                for j, (m, v) in enumerate(zip(self.means[y], self.variances[y]))]
        return spark.createDataFrame(rows, GAUSSIANS_SCHEMA)

    @classmethod
    def from_tables(cls, counts: DataFrame, gaussians: DataFrame) -> "GaussianNB":
        c = {r["label"]: r["n"] for r in counts.collect()}
        means: dict[int, list[float]] = {}
        variances: dict[int, list[float]] = {}
        for r in sorted(gaussians.collect(), key=lambda r: (r["label"], r["feature"])):
            means.setdefault(r["label"], []).append(r["mean"])
            variances.setdefault(r["label"], []).append(r["variance"])
        return cls(c, means, variances)


def class_stats(train: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Per class: n, and per coordinate the mean and population variance (wide)."""
    c = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dim):
        aggs += [F.avg(c[i]).alias(f"m{i}"), F.var_pop(c[i]).alias(f"v{i}")]
    return train.groupBy("label").agg(*aggs)


def fit(train: DataFrame, dim: int, features: str = "features") -> GaussianNB:
    """Train from valid rows; only the per-class statistics reach the driver."""
    counts, means, variances = {}, {}, {}
    for r in class_stats(train, dim, features).collect():
        y = r["label"]
        counts[y] = r["n"]
        means[y] = [r[f"m{i}"] for i in range(dim)]
        variances[y] = [r[f"v{i}"] for i in range(dim)]
    return GaussianNB(counts, means, variances)


def log_score(model: GaussianNB, label: int, features: Column) -> Column:
    """Log joint score of a class; null when the class had no training rows."""
    if model.counts.get(label, 0) == 0:
        return F.lit(None).cast("double")
    total = F.lit(math.log(model.counts[label] / model.total))
    for j, (m, v) in enumerate(zip(model.means[label], model.variances[label])):
        var = max(v, VARIANCE_FLOOR)
        diff = features[j] - F.lit(m)
        total = total + F.lit(-0.5 * math.log(2.0 * math.pi * var)) - diff * diff / F.lit(2.0 * var)
    return total


def predict(model: GaussianNB, df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``score0``, ``score1`` and ``prediction`` (higher score, ties to 0)."""
    s0, s1 = (log_score(model, y, F.col(features)) for y in LABELS)
    scored = df.withColumn("score0", s0).withColumn("score1", s1)
    pred = (F.when(F.col("score1").isNotNull()
                   & (F.col("score0").isNull() | (F.col("score1") > F.col("score0"))), F.lit(1))
            .otherwise(F.lit(0)))
    return scored.withColumn("prediction", pred.cast("int"))
