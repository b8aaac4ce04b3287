"""Full-covariance Gaussian mixtures fitted by EM.

The per-row work, Mahalanobis distances under six 68 x 68 covariances, is
matrix algebra that Spark's column functions cannot do efficiently, so it
runs as Arrow batches in ``mapInPandas`` with NumPy.  Each batch returns only
its partial sums (responsibility totals, weighted coordinate sums, weighted
scatter matrices), in long form, and Spark adds them up per entry: the data
never leaves its task, and the driver receives only the model.

Densities are handled in log space: ``ln N = -(d ln 2 pi + ln|S| + m) / 2``
with the Cholesky factor of each covariance computed once per pass on the
driver, and responsibilities use log-sum-exp, so densities far below the
smallest double neither vanish nor give 0/0.

A component that no row belongs to gets the weight 0, keeps its mean and covariance,
and takes no rows from then on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skarv.sources.models import MIXTURE_SCHEMA
from skarv.sources.versioned import current_version, read_current, write_version

SINGULAR_RIDGE = 1e-4
FLAT_EIGENVALUE = 1e-11
#: A component whose responsibilities sum to less is empty.
EMPTY = 1e-300
STATS_SCHEMA = "kind string, component int, i int, value double"


@dataclass
class Mixture:
    weights: np.ndarray          # (k,)
    means: np.ndarray            # (k, d)
    covs: np.ndarray             # (k, d, d)

    @property
    def k(self) -> int:
        return len(self.weights)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, float(self.weights[c]), [float(v) for v in self.means[c]],
                 [[float(v) for v in row] for row in self.covs[c]]) for c in range(self.k)]
        return spark.createDataFrame(rows, MIXTURE_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Mixture":
        rows = sorted(table.collect(), key=lambda r: r["component"])
        return cls(np.array([r["weight"] for r in rows], dtype=float),
                   np.array([r["mean"] for r in rows], dtype=float),
                   np.array([r["cov"] for r in rows], dtype=float))


def _factors(covs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inverse Cholesky factors and log-determinants of each covariance."""
    inv_l, logdet = [], []
    for s in covs:
        chol = np.linalg.cholesky(s)
        inv_l.append(np.linalg.inv(chol))
        logdet.append(2.0 * float(np.sum(np.log(np.diag(chol)))))
    return np.array(inv_l), np.array(logdet)


def log_densities(x: np.ndarray, means: np.ndarray, inv_l: np.ndarray, logdet: np.ndarray) -> np.ndarray:
    """(rows, k) natural-log multivariate normal densities."""
    d = x.shape[1]
    out = np.empty((x.shape[0], len(means)))
    for c in range(len(means)):
        y = (x - means[c]) @ inv_l[c].T
        out[:, c] = -0.5 * (d * math.log(2.0 * math.pi) + logdet[c] + np.einsum("ij,ij->i", y, y))
    return out


def _log_posterior(logd: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Responsibilities (rows, k) and per-row log mixture density."""
    with np.errstate(divide="ignore"):
        joint = logd + np.log(weights)
    top = np.max(joint, axis=1, keepdims=True)
    lse = top[:, 0] + np.log(np.sum(np.exp(joint - top), axis=1))
    return np.exp(joint - lse[:, None]), lse


def _features(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return np.array(pdf[col].tolist(), dtype=float)


def _broadcast(spark: SparkSession, mixture: Mixture):
    inv_l, logdet = _factors(mixture.covs)
    return spark.sparkContext.broadcast((mixture.weights, mixture.means, inv_l, logdet))


def partial_stats(points: DataFrame, mixture: Mixture, scatter_means: np.ndarray | None = None,
                  features: str = "features") -> DataFrame:
    """Per task: row count, log-likelihood, responsibility sums and weighted sums.

    With ``scatter_means`` it also emits the responsibility-weighted scatter
    of the rows around those means.  Rows are long form (kind, component, i,
    value) and still need summing per (kind, component, i).
    """
    spark = points.sparkSession
    params = _broadcast(spark, mixture)
    centres = None if scatter_means is None else spark.sparkContext.broadcast(scatter_means)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sums are accumulated over every batch of the task and emitted once,
        # so the partial statistics are k * d * d numbers per task, not per batch.
        weights, means, inv_l, logdet = params.value
        k, d = means.shape
        rows, ll = 0, 0.0
        r_sum, rx = np.zeros(k), np.zeros((k, d))
        ss = np.zeros((k, d, d)) if centres is not None else None
        for pdf in batches:
            if pdf.empty:
                continue
            x = _features(pdf, features)
            resp, lse = _log_posterior(log_densities(x, means, inv_l, logdet), weights)
            rows += len(x)
            ll += float(lse.sum())
            r_sum += resp.sum(axis=0)
            rx += resp.T @ x
            if ss is not None:
                mu = centres.value
                for c in range(k):
                    diff = x - mu[c]
                    ss[c] += diff.T @ (diff * resp[:, [c]])
        if rows == 0:
            return
        parts = [pd.DataFrame({"kind": ["n", "ll"] + ["r"] * k, "component": [0, 0] + list(range(k)),
                               "i": [0] * (k + 2), "value": [float(rows), ll] + [float(v) for v in r_sum]}),
                 pd.DataFrame({"kind": "rx", "component": np.repeat(np.arange(k), d),
                               "i": np.tile(np.arange(d), k), "value": rx.ravel()})]
        if ss is not None:
            parts.append(pd.DataFrame({"kind": "ss", "component": np.repeat(np.arange(k), d * d),
                                       "i": np.tile(np.arange(d * d), k), "value": ss.ravel()}))
        out = pd.concat(parts, ignore_index=True)
        out["component"] = out["component"].astype("int32")
        out["i"] = out["i"].astype("int32")
        yield out

    stats = points.select(features).mapInPandas(run, STATS_SCHEMA)
    return stats.groupBy("kind", "component", "i").agg(F.sum("value").alias("value"))


@dataclass
class EStats:
    n: int
    ll: float
    r_sum: np.ndarray
    rx: np.ndarray
    scatter: np.ndarray | None


def collect_stats(points: DataFrame, mixture: Mixture, scatter_means: np.ndarray | None = None,
                  features: str = "features") -> EStats:
    k, d = mixture.means.shape
    rows = partial_stats(points, mixture, scatter_means, features).collect()
    n, ll = 0, 0.0
    r_sum, rx = np.zeros(k), np.zeros((k, d))
    ss = np.zeros((k, d * d)) if scatter_means is not None else None
    for r in rows:
        kind, c, i, v = r["kind"], r["component"], r["i"], r["value"]
        if kind == "n":
            n = int(round(v))
        elif kind == "ll":
            ll = v
        elif kind == "r":
            r_sum[c] = v
        elif kind == "rx":
            rx[c, i] = v
        elif kind == "ss" and ss is not None:
            ss[c, i] = v
    scatter = None if ss is None else ss.reshape(k, d, d)
    return EStats(n, ll, r_sum, rx, scatter)


def is_flat(cov: np.ndarray) -> bool:
    """True when the points span fewer dimensions, up to rounding: such a matrix gives no density."""
    return bool(np.linalg.eigvalsh(cov)[0] < FLAT_EIGENVALUE)


def determinant_is_zero(cov: np.ndarray) -> bool:
    """True when the determinant is exactly 0; its logarithm can't underflow to that."""
    return bool(np.isneginf(np.linalg.slogdet(cov)[1]))


def weights_and_means(stats: EStats) -> tuple[np.ndarray, np.ndarray]:
    """``w = sum(r) / n``, ``mean = sum(r x) / sum(r)`` (NaN where sum(r) is 0)."""
    weights = stats.r_sum / stats.n if stats.n else np.full_like(stats.r_sum, np.nan)
    with np.errstate(invalid="ignore", divide="ignore"):
        means = stats.rx / stats.r_sum[:, None]
    return weights, means


def covariances(stats: EStats, singular: Callable[[np.ndarray], bool] = is_flat) -> np.ndarray:
    """Weighted scatter over ``sum(r)``, symmetrised; a ridge where ``singular`` says so."""
    assert stats.scatter is not None
    out = []
    for c in range(len(stats.r_sum)):
        with np.errstate(invalid="ignore", divide="ignore"):
            cov = stats.scatter[c] / stats.r_sum[c]
        cov = (cov + cov.T) / 2.0
        if np.all(np.isfinite(cov)) and singular(cov):
            cov = cov + SINGULAR_RIDGE * np.eye(cov.shape[0])
        out.append(cov)
    return np.array(out)


def em_step(points: DataFrame, mixture: Mixture, two_pass: bool = False, features: str = "features",
            singular: Callable[[np.ndarray], bool] = is_flat) -> tuple[Mixture, EStats]:
    """One EM iteration; returns the new mixture and the E-step statistics.

    Standard EM needs two passes over the rows: the first gives weights and
    means, the second the scatter around the new means with the same
    responsibilities.  ``two_pass`` recomputes responsibilities in the second
    pass from the new weights and means with the old covariances, a variant
    that is also offered as its own job.
    """
    first = collect_stats(points, mixture, None, features)
    weights, means = weights_and_means(first)
    empty = first.r_sum < EMPTY
    weights[empty], means[empty] = 0.0, mixture.means[empty]
    second_model = Mixture(weights, means, mixture.covs) if two_pass else mixture
    second = collect_stats(points, second_model, means, features)
    covs = covariances(second, singular)
    covs[second.r_sum < EMPTY] = mixture.covs[second.r_sum < EMPTY]
    return Mixture(weights, means, covs), first


def fit(points: DataFrame, start: Mixture, iterations: int, model_dir: str, features: str = "features") -> Mixture:
    """Run EM up to ``iterations`` in all, storing the mixture after each as a version of the table ``model_dir``.

    A table that already has versions is gone on from, so a run that stopped repeats at most
    the iteration it was in; ``start`` counts only for a new table.
    """
    spark = points.sparkSession
    done = current_version(spark, model_dir) or 0
    mixture = Mixture.from_table(read_current(spark, model_dir)) if done else start
    for _ in range(done, iterations):
        mixture, _ = em_step(points, mixture, features=features)
        write_version(spark, mixture.table(spark).coalesce(1), model_dir)
    return mixture


def log_likelihood(points: DataFrame, mixture: Mixture, features: str = "features") -> tuple[int, float]:
    s = collect_stats(points, mixture, None, features)
    return s.n, s.ll


def score(points: DataFrame, mixture: Mixture, key: str = "point_id",
          features: str = "features", weighted: bool = False) -> DataFrame:
    """Per row: ``component`` of highest (log) density and that ``log_density``.

    Mixture weights are ignored unless ``weighted``, but a component of weight 0
    takes no rows; ties go to the smaller component.
    """
    spark = points.sparkSession
    params = _broadcast(spark, mixture)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, means, inv_l, logdet = params.value
        for pdf in batches:
            if pdf.empty:
                continue
            logd = log_densities(_features(pdf, features), means, inv_l, logdet)
            with np.errstate(divide="ignore"):
                logd = logd + (np.log(w) if weighted else np.where(w > 0, 0.0, -np.inf))
            best = np.argmax(logd, axis=1)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "component": best.astype("int32"),
                                "log_density": logd[np.arange(len(best)), best]})

    return points.select(key, features).mapInPandas(
        run, f"{key} long, component int, log_density double")


def responsibilities(points: DataFrame, mixture: Mixture, key: str = "point_id",
                     features: str = "features") -> DataFrame:
    """One row per input row and component with its posterior probability."""
    spark = points.sparkSession
    params = _broadcast(spark, mixture)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, means, inv_l, logdet = params.value
        k = len(w)
        for pdf in batches:
            if pdf.empty:
                continue
            resp, _ = _log_posterior(log_densities(_features(pdf, features), means, inv_l, logdet), w)
            yield pd.DataFrame({key: np.repeat(pdf[key].to_numpy(), k),
                                "component": np.tile(np.arange(k, dtype="int32"), len(pdf)),
                                "resp": resp.ravel()})

    return points.select(key, features).mapInPandas(run, f"{key} long, component int, resp double")


def memberships(points: DataFrame, mixture: Mixture, key: str = "point_id", features: str = "features") -> DataFrame:
    """Per row: the most probable ``component``, weights included, and its ``probability``."""
    params = _broadcast(points.sparkSession, mixture)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, means, inv_l, logdet = params.value
        for pdf in batches:
            if pdf.empty:
                continue
            resp, _ = _log_posterior(log_densities(_features(pdf, features), means, inv_l, logdet), w)
            best = np.argmax(resp, axis=1)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "component": best.astype("int32"),
                                "probability": resp[np.arange(len(best)), best]})

    return points.select(key, features).mapInPandas(run, f"{key} long, component int, probability double")
