"""Logistic regression trained by batch gradient ascent.

Each step is one aggregate of d + 1 sums over the training rows:
``w_j += rate * sum((y - sigmoid(z)) * x_j)`` with ``x_0 = 1`` for the
intercept; it is a sum, not a mean, and there is no penalty.  The same pass
also sums the log-likelihood ``sum(y z - ln(1 + e^z))``, written as
``y z - max(z, 0) - log1p(e^-|z|)`` so large ``|z|`` never overflows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skarv.learn.vectors import dot
from skarv.sources.models import WEIGHTS_SCHEMA

RATE = 1e-6
TOLERANCE = 1000.0


def weights_from_table(table: DataFrame) -> list[float]:
    """Weights by feature number: 0 is the intercept, i multiplies the i-th value."""
    rows = sorted(table.select("feature", "weight").collect(), key=lambda r: r["feature"])
    return [float(r["weight"]) for r in rows]


def weights_table(spark: SparkSession, weights: list[float]) -> DataFrame:
    return spark.createDataFrame([(j, w) for j, w in enumerate(weights)], WEIGHTS_SCHEMA)


def linear(weights: list[float], features: Column) -> Column:
    return dot(features, weights[1:], weights[0])


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_likelihood_term(y: Column, z: Column) -> Column:
    return y * z - F.greatest(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z)))


@dataclass
class StepResult:
    n: int
    ll: float
    gradient: list[float]


def likelihood_and_gradient(train: DataFrame, weights: list[float],
                            features: str = "features") -> StepResult:
    """One pass: row count, log-likelihood and summed gradient at ``weights``."""
    x = F.col(features)
    z = linear(weights, x)
    y = F.col("label").cast("double")
    resid = y - sigmoid(z)
    dim = len(weights) - 1
    row = (train.select(y.alias("_y"), z.alias("_z"), resid.alias("_r"), x.alias("_x"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum(log_likelihood_term(F.col("_y"), F.col("_z"))).alias("ll"),
                F.sum("_r").alias("g0"),
                *[F.sum(F.col("_r") * F.col("_x")[i]).alias(f"g{i + 1}") for i in range(dim)])
           .first())
    grad = [float(row[f"g{j}"] or 0.0) for j in range(dim + 1)]
    return StepResult(int(row["n"]), float(row["ll"] or 0.0), grad)


def log_likelihood(train: DataFrame, weights: list[float], features: str = "features") -> float:
    x = F.col(features)
    row = train.agg(F.sum(log_likelihood_term(F.col("label").cast("double"),
                                              linear(weights, x))).alias("ll")).first()
    return float(row["ll"] or 0.0)


def step(weights: list[float], gradient: list[float], rate: float = RATE) -> list[float]:
    return [w + rate * g for w, g in zip(weights, gradient)]


@dataclass
class TraceRow:
    step: int
    ll_before: float
    ll_after: float
    converged: bool
    weights: list[float]


def train(train_rows: DataFrame, weights: list[float], max_iter: int = 1,
          rate: float = RATE, tolerance: float = TOLERANCE,
          on_step=None) -> tuple[list[float], list[TraceRow]]:
    """Gradient ascent until the likelihood change is below ``tolerance`` or ``max_iter`` steps.

    Each step costs one pass: the pass that computes the gradient at the
    current weights also yields their likelihood, which is the previous
    step's ``ll_after``.  ``on_step`` receives each step's row, e.g. to save
    the weights after every step.
    """
    trace: list[TraceRow] = []
    current = likelihood_and_gradient(train_rows, weights)
    w = list(weights)
    for s in range(1, max_iter + 1):
        new_w = step(w, current.gradient, rate)
        nxt = likelihood_and_gradient(train_rows, new_w)
        change = nxt.ll - current.ll
        row = TraceRow(s, current.ll, nxt.ll, abs(change) < tolerance, new_w)
        trace.append(row)
        if on_step is not None:
            on_step(row)
        w, current = new_w, nxt
        if row.converged:
            break
    return w, trace


def predict(weights: list[float], df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``z``, ``probability`` and ``prediction`` (1 when z > 0)."""
    z = linear(weights, F.col(features))
    return (df.withColumn("z", z).withColumn("probability", sigmoid(F.col("z")))
            .withColumn("prediction", (F.col("z") > 0).cast("int")))
