"""Toxicity scores from a sparse logistic regression over hashed word features.

Features are the distinct words, word pairs and pairs with one word skipped of
a text, hashed to ``DIMENSIONS`` coordinates.  FTRL-proximal learns with a rate
of its own for each coordinate, and its L1 penalty leaves most weights at zero.
It learns from at most about ``SAMPLE_ROWS`` labelled documents, picked by a hash of
their ids.  These are dealt into shards of bounded size; each shard trains a model,
for ``ROUNDS`` rounds that start from the weights before.  A weight changes by
the average over the shards that have its feature, so a word that few shards
have counts in full.  The model's size is fixed, so it can be broadcast.

Defined results: a null or empty text has no features and gets the score of the
intercept; rows without a label don't train; without any labelled rows all
scores are 0.  Input columns ``score`` and ``predicted`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skarv.llm.language_id import folded, held_out
from skarv.llm.text_arrays import binary_column, mix64, slices, word_hashes, words
from skarv.session import Materialized

DIMENSIONS = 1 << 20
SAMPLE_ROWS = 1 << 16
SHARD_ROWS = 4096
ROUNDS = 2
PASSES = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 1.0
#: Toxic texts are few, so each counts this often.
TOXIC_WEIGHT = 6.0


def features(column: pa.Array) -> list[np.ndarray]:
    """The distinct coordinates of each text; coordinate 0 is the intercept."""
    found = []
    for _, data, bounds in slices(binary_column(column)):
        data, bounds = folded(data, bounds)
        starts, ends, first = words(data, bounds)
        one = word_hashes(data, starts, ends)
        two = mix64(one[:-1] * np.uint64(3) + one[1:])
        skip = mix64(one[:-2] * np.uint64(5) + one[2:])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = np.concatenate([one[a:b], two[a: max(a, b - 1)], skip[a: max(a, b - 2)]])
            found.append(np.r_[0, np.unique((own % np.uint64(DIMENSIONS - 1)).astype(np.int64) + 1)])
    return found


def probability(weights: np.ndarray, coordinates: np.ndarray) -> float:
    return 1 / (1 + np.exp(-np.clip(weights[coordinates].sum(), -35, 35)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Weights after ``PASSES`` passes of FTRL-proximal over the rows, from ``start``."""
    n = np.zeros(DIMENSIONS)
    # The z that gives the starting weights while n is 0.
    z = -start * (BETA / ALPHA + L2) - np.sign(start) * L1

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * L1 * (at > 0)  # the intercept isn't penalised
        active = np.abs(z[at]) > np.abs(pull)
        return np.where(active, (pull - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(PASSES):
        for at, label in zip(rows, labels):
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            slope *= TOXIC_WEIGHT if label else 1.0
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    return weights(np.arange(DIMENSIONS))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                    most: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` with a label, for about ``most`` of the labelled ids if there are more.

    The picked labels are few enough to be sent to all tasks, so no text is shuffled.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, label_col)
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64(id_col, F.lit(5)), F.lit(1 << 30)) < share * (1 << 30))
    return docs.join(F.broadcast(picked), id_col)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Averaged weights, learned from every row that has a label."""
    spark = labelled.sparkSession
    # Written once: every round reads the same rows in the same order, also after an executor is lost.
    scratch = Materialized(spark, "labelled", keep=1)
    rows = scratch.write(labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")))
    count = rows.count()
    weights = np.zeros(DIMENSIONS)
    if not count:
        weights[0] = -np.inf
        return weights
    shards = -(-count // SHARD_ROWS)
    # Copies of a text are spread by their place, so that no shard outgrows the others.
    dealt = rows.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
    for _ in range(ROUNDS):
        before = spark.sparkContext.broadcast(weights)

        def fit(shard: pa.Table) -> pa.Table:
            shard = shard.combine_chunks()
            found = features(shard.column("text"))
            own = ftrl(found, np.asarray(shard.column("label")), before.value)
            at = np.unique(np.concatenate(found))
            return pa.table({"at": pa.array(at), "change": pa.array(own[at] - before.value[at])})

        learned = dealt.groupBy("shard").applyInArrow(fit, "at long, change double").groupBy("at").agg(
            F.avg("change").alias("change")).where("change <> 0").toPandas()
        weights = weights.copy()
        weights[learned["at"].to_numpy()] += learned["change"].to_numpy()
    scratch.close()
    return weights


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of the label 1, and ``predicted``."""
    at = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((at, weights[at]))
    dense: list[np.ndarray] = []

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        if not dense:
            dense.append(np.zeros(DIMENSIONS))
            dense[0][shared.value[0]] = shared.value[1]
        return pa.array([probability(dense[0], own) for own in features(texts)], pa.float64())

    return docs.withColumn("score", judge(F.col(text_col))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    weights = train(labelled_sample(docs, labels.where(~held_out())))
    return score(docs, weights).select("doc_id", held_out().alias("held_out"), "score", "predicted")
