"""Lloyd's k-means with given or seeded starting centres.

One pass per iteration: every row is assigned to its nearest centre (squared
Euclidean distance over signed coordinates, ties to the smaller cluster
number) and, in the same pass, the per-cluster counts, coordinate sums and
the total cost are summed.  The distance work runs on Arrow batches with
NumPy; each task returns only k partial sums, so only k centres come back
to the driver.  A cluster that loses all its rows keeps its centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skarv.sources.models import KMEANS_SCHEMA

SEED_ROUNDS = 4


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (first on ties) and its squared distance, per row."""
    d = np.stack([((x - c) ** 2).sum(axis=1) for c in centers], axis=1)
    best = np.argmin(d, axis=1)
    return best, d[np.arange(len(x)), best]


def _matrix(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return np.stack(pdf[col].to_numpy()).astype(float) if len(pdf) else np.empty((0, 0))


def assign(df: DataFrame, centers: list[list[float]], key: str = "point_id",
           features: str = "features") -> DataFrame:
    """``key, cluster, distance`` for every row: nearest centre, clusters numbered from 1.

    Distances are computed per Arrow batch with NumPy; the centres travel
    with the task as a small broadcast.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(np.array(centers, dtype=float))
    key_type = dict(df.dtypes)[key]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            best, dist = _nearest(_matrix(pdf, features), c)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "cluster": (best + 1).astype("int32"),
                                "distance": dist})

    return df.select(key, features).mapInPandas(run, f"{key} {key_type}, cluster int, distance double")


@dataclass
class PassResult:
    cost: float
    counts: dict[int, int]
    sums: dict[int, list[float]]

    @property
    def nonempty(self) -> int:
        return sum(1 for n in self.counts.values() if n > 0)


def assignment_pass(points: DataFrame, centers: list[list[float]], dim: int,
                    features: str = "features") -> PassResult:
    """Assign every row and sum counts, costs and coordinates per cluster.

    Each task emits only its per-cluster partial sums in long form
    (cluster, i, value), which Spark adds up per entry; no row leaves its
    task and only k x (d + 2) numbers reach the driver.
    """
    spark = points.sparkSession
    shared = spark.sparkContext.broadcast(np.array(centers, dtype=float))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Accumulated over every batch of the task and emitted once per task.
        c = shared.value
        k, d = c.shape
        values = np.zeros((k, d + 2))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = _matrix(pdf, features)
            best, dist = _nearest(x, c)
            values[:, 0] += np.bincount(best, minlength=k)
            values[:, 1] += np.bincount(best, weights=dist, minlength=k)
            np.add.at(values[:, 2:], best, x)
        if seen:
            yield pd.DataFrame({"cluster": np.repeat(np.arange(1, k + 1, dtype="int32"), d + 2),
                                "i": np.tile(np.arange(d + 2, dtype="int32"), k),
                                "value": values.ravel()})

    rows = (points.select(features).mapInPandas(run, "cluster int, i int, value double")
            .groupBy("cluster", "i").agg(F.sum("value").alias("value")).collect())
    counts = {c: 0 for c in range(1, len(centers) + 1)}
    sums = {c: [0.0] * dim for c in counts}
    cost = 0.0
    for r in rows:
        if r["i"] == 0:
            counts[r["cluster"]] = int(round(r["value"]))
        elif r["i"] == 1:
            cost += r["value"]
        else:
            sums[r["cluster"]][r["i"] - 2] = r["value"]
    return PassResult(cost, counts, sums)


def update(centers: list[list[float]], result: PassResult) -> list[list[float]]:
    """Mean of each cluster's rows; an empty cluster keeps its centre."""
    out = []
    for i, c in enumerate(centers):
        n = result.counts.get(i + 1, 0)
        out.append([s / n for s in result.sums[i + 1]] if n else list(c))
    return out


@dataclass
class KMeansRun:
    centers: list[list[float]]
    history: list[list[list[float]]] = field(default_factory=list)
    costs: list[float] = field(default_factory=list)
    nonempty: list[int] = field(default_factory=list)
    final_counts: dict[int, int] = field(default_factory=dict)


def lloyd(points: DataFrame, start: list[list[float]], iterations: int = 10,
          features: str = "features", on_iteration=None) -> KMeansRun:
    """Run ``iterations`` updates from ``start``.

    ``costs[i]`` and ``nonempty[i]`` describe the assignment to the centres
    after ``i`` updates, for i = 0 .. iterations; ``final_counts`` are the
    cluster sizes under the final centres.  ``on_iteration(i, centers)`` can
    store the centres after each update.
    """
    dim = len(start[0])
    cached = points.select(features).persist()
    try:
        run = KMeansRun(centers=[list(c) for c in start], history=[[list(c) for c in start]])
        for i in range(iterations + 1):
            result = assignment_pass(cached, run.centers, dim, features)
            run.costs.append(result.cost)
            run.nonempty.append(result.nonempty)
            if i == iterations:
                run.final_counts = result.counts
                break
            run.centers = update(run.centers, result)
            run.history.append([list(c) for c in run.centers])
            if on_iteration is not None:
                on_iteration(i + 1, run.centers)
        return run
    finally:
        cached.unpersist()


def nearest_center(features: Column, centers: list[list[float]]) -> Column:
    """Number of the nearest centre, from 1; ties to the smaller number."""
    return F.array_min(F.array(*(F.struct(
        sum((features[i] - v) * (features[i] - v) for i, v in enumerate(c)).alias("distance"),
        F.lit(number).alias("cluster")) for number, c in enumerate(centers, 1))))["cluster"]


def _vectors_of(points: DataFrame, found: DataFrame, key: str, features: str) -> list[list[float]]:
    """The vectors of a few rows, given by their keys."""
    keys = [r[key] for r in found.select(key).collect()]
    return sorted({tuple(r[features]) for r in points.where(F.col(key).isin(keys)).select(features).collect()})


def spread_centers(points: DataFrame, k: int, seed: int = 42, key: str = "point_id",
                   features: str = "features") -> list[list[float]]:
    """k starting centres far apart, by parallel k-means++; fewer if there are fewer different vectors.

    Each round draws 2k more candidates, with odds that follow their squared distance from
    those found so far.  The candidates, weighted by the rows nearest to them, are then thinned
    out to k in the same manner.
    """
    luck = lambda step: -F.log((F.pmod(F.xxhash64(key, F.lit(seed + step)), F.lit(1 << 40)) + 1) / float(1 << 40))
    found = _vectors_of(points, points.orderBy(luck(0), key).limit(1), key, features)
    step = 0
    while found and (step < SEED_ROUNDS or len(found) < k):
        step += 1
        far = assign(points, found, key, features).where("distance > 0")
        # The least of exponential waiting times is a draw by weight, without replacement.
        new = _vectors_of(points, far.orderBy(luck(step) / F.col("distance"), key).limit(2 * k), key, features)
        if not new:
            break
        found = [*found, *new]
    if not found:
        return []
    pool = np.array(found)
    weight = np.array([n for _, n in sorted(assignment_pass(points, found, pool.shape[1], features).counts.items())])
    rng, start = np.random.default_rng(seed), [int(weight.argmax())]
    while len(start) < min(k, len(pool)):
        odds = weight * _nearest(pool, pool[start])[1]
        start.append(int(rng.choice(len(pool), p=odds / odds.sum())))
    return pool[start].tolist()


def _moving(points: DataFrame, old: list[list[float]], new: list[list[float]], features: str) -> float:
    """Share of rows whose nearest centre has another number among ``new`` than among ``old``."""
    at = F.col(features)
    return points.agg(F.avg((nearest_center(at, old) != nearest_center(at, new)).cast("double"))).first()[0]


def settled(points: DataFrame, centers: list[list[float]], key: str = "point_id", features: str = "features",
            moving: float = 0.008) -> list[list[float]]:
    """Lloyd's iterations until at most this share of rows is nearer to another cluster's mean than to its own.

    A cluster without rows starts again at the row furthest from its centre.  Centres are
    rounded to nine decimals, so that the order of sums doesn't decide between rows.
    """
    while centers:
        result = assignment_pass(points, centers, len(centers[0]), features)
        new = [[round(v, 9) for v in c] for c in update(centers, result)]
        if result.nonempty < len(centers):
            empty = next(i for i in range(len(centers)) if not result.counts[i + 1])
            far = assign(points, centers, key, features).where("distance > 0").orderBy(F.desc("distance"), key).limit(1)
            new[empty] = list(_vectors_of(points, far, key, features)[0])
        elif _moving(points, centers, new, features) <= moving:
            break
        centers = new
    return centers


def centers_table(spark: SparkSession, centers: list[list[float]]) -> DataFrame:
    return spark.createDataFrame([(i + 1, [float(v) for v in c]) for i, c in enumerate(centers)],
                                 KMEANS_SCHEMA)


def centers_from_table(table: DataFrame) -> list[list[float]]:
    return [list(r["center"]) for r in sorted(table.collect(), key=lambda r: r["cluster"])]


def init_centers(points: DataFrame, k: int = 6, seed: int = 42,
                 key: str = "point_id", features: str = "features") -> DataFrame:
    """k centres taken from k different points chosen by a seeded hash.

    Ordering by ``xxhash64(key, seed)`` and keeping k rows is a distributed
    top-k (each task keeps k candidates), and the same seed picks the same
    points.
    """
    distinct = points.dropDuplicates([key])
    chosen = (distinct.select(key, features, F.xxhash64(F.col(key), F.lit(seed)).alias("_h"))
              .orderBy("_h", key).limit(k))
    # Numbering runs over the k chosen rows only.
    order = Window.orderBy("_h", key)
    return chosen.select(F.row_number().over(order).cast("int").alias("cluster"),
                         F.col(features).alias("center"))
