"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  Its documents are each due
``target / words of the source`` copies; the whole part is taken, and the
fraction is rounded so that the words taken stay near the target.  Rounding
pairs two documents and moves words from one to the other, in a random
direction whose odds keep each expectation, until one of them has a whole
number of copies; the other one meets the next document.  No pair changes the
sum, so a bucket of documents ends with one fractional document per source.
These residuals are paired again along a reduction tree.

A few documents of every size are held back from pairing until the root of the
tree.  There they are taken from the largest down as long as they fit into what
is still due, so a source misses its target by less than the smallest document
that was left out, not by a large one.

Targets share all words by weight; none exceeds ``MOST_COPIES`` times its
source's words, and what is cut off is shared again among the rest by weight.

Defined results: a null source is a source like any other and comes last; a
null text has no words; documents without words stay once; repeated rows (equal
id, source and text) are taken together.  Reruns agree, on any number of
machines.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skarv.llm.text_arrays import mix64
from skarv.session import Materialized

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BUCKET_ROWS = 20_000
FAN_IN = 50
#: Documents of a source and a power of two of words that each bucket holds back.
HELD_BACK = 4

_RESIDUAL = "source string, bucket long, row_key long, row_check int, words long, share double, up boolean"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
            most: int = MOST_COPIES) -> dict[str | None, float]:
    """Each source's share of all words; sources are weighted in code-point order, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    found: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), list(names)
    while open_:
        rate = left / sum(weight[n] for n in open_)
        full = [n for n in open_ if weight[n] * rate > most * sizes[n]]
        if not full:
            return found | {n: weight[n] * rate for n in open_}
        for name in full:
            found[name] = float(most * sizes[name])
            left -= found[name]
        open_ = [n for n in open_ if n not in found]
    return found


def round_in_pairs(words: np.ndarray, share: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """Move words between documents until all but one are at 0 or 1."""
    share = share.tolist()
    words, luck = words.tolist(), luck.tolist()
    held = None
    for i in range(len(share)):
        if not 0 < share[i] < 1:
            continue
        if held is None:
            held = i
            continue
        j = held
        up = min((1 - share[i]) * words[i], share[j] * words[j])
        down = min(share[i] * words[i], (1 - share[j]) * words[j])
        move = up if luck[i] * (up + down) < down else -down
        share[i] += move / words[i]
        share[j] -= move / words[j]
        for k in (i, j):
            if share[k] < 1e-9 or share[k] > 1 - 1e-9:
                share[k] = float(round(share[k]))
        held = next((k for k in (i, j) if 0 < share[k] < 1), None)
    return np.array(share)


def take_what_fits(words: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Whole documents, largest first, whose words come near those that the shares stand for."""
    due, taken = float(words @ share), np.zeros(len(words))
    for i in np.argsort(-words, kind="stable"):
        if words[i] <= due + 1e-6:
            taken[i], due = 1, due - words[i]
    left = np.flatnonzero(taken == 0)
    if len(left):
        least = left[words[left].argmin()]
        taken[least] = words[least] < 2 * due
    return taken


def _rounding(root: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Round each source's rows of a bucket; the order and the luck follow from the rows alone."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["source", "words", "row_key", "row_check"], na_position="last", ignore_index=True)
        luck = mix64(rows["row_key"].to_numpy(np.int64).view(np.uint64) + np.uint64(1)) / 2.0 ** 64
        words, share = rows["words"].to_numpy(), rows["share"].to_numpy(float).copy()
        size = np.frexp(words.astype(float))[1]
        held = rows.groupby(["source", size], dropna=False, sort=False).cumcount().to_numpy() < HELD_BACK
        for at in rows.groupby("source", dropna=False, sort=False).indices.values():
            free = at[~held[at]]
            share[free] = round_in_pairs(words[free], share[free], luck[free])
            if root:
                open_ = at[(share[at] > 0) & (share[at] < 1)]
                share[open_] = take_what_fits(words[open_], share[open_])
        return rows.assign(share=share, up=share == 1)

    return run


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with ``words``, ``source_words``, ``target`` and ``copies``, the times that the mix takes each.

    Input columns of these names are replaced.
    """
    spark = docs.sparkSession
    scratch = Materialized(spark, "mixing", keep=1 << 30)
    docs = docs.drop("words", "source_words", "target", "copies")
    key = [F.col(id_col), F.col(source_col), F.col(text_col)]
    keys = {"row_key": F.xxhash64(*key), "row_check": F.hash(*key)}
    sized = scratch.write(docs.select(F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col))
                                      .alias("words"), *(c.alias(k) for k, c in keys.items()))
                          .groupBy("source", "row_key", "row_check").agg(F.sum("words").alias("words")))
    # One row per source reaches the driver.
    totals = {r["source"]: (r["words"], r["n"]) for r in sized.groupBy("source").agg(
        F.sum("words").alias("words"), F.count("*").alias("n")).collect()}
    target = targets({k: v[0] for k, v in totals.items()}, weights)
    plan = spark.createDataFrame([(k, v[0], target[k], target[k] / v[0] if v[0] else 1.0) for k, v in totals.items()],
                                 "source string, source_words long, target double, rate double")
    buckets = sum(n for _, n in totals.values()) // BUCKET_ROWS + 1
    due = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    open_ = due.where("words > 0 and rate > floor(rate)").select(
        "source", F.pmod("row_key", F.lit(buckets)).alias("bucket"), "row_key", "row_check", "words",
        (F.col("rate") - F.floor("rate")).alias("share"), F.lit(False).alias("up"))
    decided = []
    while True:
        rounded = scratch.write(open_.groupBy("bucket").applyInPandas(_rounding(buckets <= 1), _RESIDUAL))
        decided.append(rounded.where("up"))
        if buckets <= 1:
            break
        buckets = -(-buckets // FAN_IN)
        open_ = rounded.where("share > 0 and share < 1").withColumn("bucket", F.pmod("bucket", F.lit(buckets)))
    extra = decided[0]
    for more in decided[1:]:
        extra = extra.unionByName(more)
    extra = scratch.write(extra.select("row_key", "row_check", F.lit(1).alias("extra")))

    rows = docs.select(F.struct(*docs.columns).alias("row"), word_count(F.col(text_col)).alias("words"),
                       *(c.alias(k) for k, c in keys.items()))
    rows = rows.join(F.broadcast(plan), F.col(f"row.`{source_col}`").cast("string").eqNullSafe(plan["source"]))
    return rows.join(extra, ["row_key", "row_check"], "left").select(
        "row.*", "words", "source_words", "target",
        F.when(F.col("words") == 0, 1).otherwise(F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
        .alias("copies"))


def mixed_sources(spark, base_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    return copies(docs).select("doc_id", F.col("words").alias("size"), F.col("source_words").alias("source_size"),
                               "target", (F.col("words") * F.col("copies")).alias("taken"))
