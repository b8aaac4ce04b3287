"""Ranked lexical search of all documents for many query items at once, exactly.

A document's score for an item sums, over the item's terms, a weight that grows with
the term's rarity times a part that grows with its count and falls with the document's
length.  Both factors are integers, so scores are exact and don't depend on the order
of addition.

The search is a dual-tree search.  Items and documents each stand in a hierarchy of
groups, and every group holds the maxima of its members' coordinates: of the term weights
for items, of the term parts for documents.  The product of two groups' maxima bounds all
scores between their members.  A pair of groups whose bound is below the weakest k-th best
score of the items in it is skipped with everything under it; the others are split up,
down to single scores.  A group is skipped only if none of its documents can enter a
result, so nothing is lost.

On Spark, documents are first reduced to their counts of terms that the items have.  Each
task builds hierarchies of the documents it reads and keeps its best for each item; only
these meet.  Tasks start with the k-th best scores among one document in ``FIRST_SHARE``,
which are never above the final ones.  Items are taken in blocks of bounded size, each
searched against all documents.

Terms are runs of letters, digits and all characters beyond ASCII, with A to Z in lower
case.  Defined results: a null or empty text has no terms, so a document without any is
never found and an item without any finds nothing; a document without an id counts for
the statistics but isn't returned; of equal items (id and text) one is searched; each of
several equal documents takes a rank of its own; other columns aren't read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skarv.llm.near_duplicates import LOWER
from skarv.llm.text_arrays import binary_column, slices, word_hashes, words
from skarv.session import Materialized

FIRST_SHARE = 64
#: Cells of a block's table of items and terms.
BLOCK_CELLS = 1 << 22
#: Members of the two levels of groups.
ITEM_GROUPS = (64, 8)
DOCUMENT_GROUPS = (256, 16)
#: Frequent terms by which similar texts are put side by side.
MARKS = 16

_PARTS_TERMS = np.ones(256, dtype=bool)
_PARTS_TERMS[0x80:] = False
_PARTS_TERMS[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = False


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first row, a key of each term, and where each text's terms start."""
    for row, data, bounds in slices(binary_column(column)):
        data = LOWER[data]
        starts, ends, first = words(data, bounds, _PARTS_TERMS)
        yield row, word_hashes(data, starts, ends), first


def _maxima(group: np.ndarray, term: np.ndarray, value: np.ndarray, terms: int) -> tuple[np.ndarray, ...]:
    """The greatest value of each term in each group: groups, terms, values, sorted."""
    key = group * terms + term
    order = np.argsort(key, kind="stable")
    key = key[order]
    at = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return key[at] // terms, key[at] % terms, np.maximum.reduceat(value[order], at) if len(at) else value[:0]


class Items:
    """A block of items: their ids and how often each has each of the block's terms."""

    def __init__(self, rows: list[tuple[object, str]]):
        found = [key for _, key, first in _terms(pa.array([text for _, text in rows], pa.string()))
                 for key in np.split(key, first[1:-1])]
        self.terms = np.unique(np.concatenate(found))
        counts = np.zeros((len(rows), len(self.terms)), np.int64)
        for own, key in zip(counts, found):
            np.add.at(own, np.searchsorted(self.terms, key), 1)
        #: Terms that most items have tell languages and styles apart; similar items go side by side.
        self.marks = np.argsort(-(counts > 0).sum(axis=0), kind="stable")[:MARKS]
        order = np.lexsort((counts[:, self.marks] > 0).T[::-1]) if len(self.marks) else np.arange(len(rows))
        self.counts = counts[order]
        self.ids = [rows[i][0] for i in order]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``doc_id, n, terms, counts``: the length of each document and its counts of the block's terms."""
        size = len(self.terms)
        for batch in batches:
            for row, key, first in _terms(batch.column(1)):
                texts = len(first) - 1
                text = np.repeat(np.arange(texts), np.diff(first))
                at = np.minimum(np.searchsorted(self.terms, key), size - 1)
                known = self.terms[at] == key
                pair, n = np.unique(text[known] * size + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(pair, np.arange(texts + 1) * size), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, texts), "n": pa.array(np.diff(first)),
                    "terms": pa.ListArray.from_arrays(ends, pa.array((pair % size).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))})


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, n``: documents that have each term; -1 stands for any term, -2 for all terms with repeats."""
    found: dict[int, int] = {}
    for batch in batches:
        length = np.asarray(batch.column("n"))
        term, n = np.unique(np.asarray(batch.column("terms").flatten()), return_counts=True)
        for key, value in zip([-1, -2, *term.tolist()], [int((length > 0).sum()), int(length.sum()), *n.tolist()]):
            found[key] = found.get(key, 0) + value
    yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int32()),
                                      "n": pa.array(found.values(), pa.int64())})


class Best:
    """The ``k`` best documents of each item: by score, then by the smaller id."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        item, doc, score = (np.concatenate(own) for own in zip((self.item, self.doc, self.score), *found))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.k]
        self.item, self.doc, self.score = item[rank < self.k], doc[order], score[order]
        full = rank[rank < self.k] == self.k - 1
        self.least[self.item[full]] = np.maximum(self.least[self.item[full]], self.score[full])


class Search:
    """Finds the documents that score highest for each item of a block."""

    def __init__(self, items: Items, statistics: dict[int, int], k: int, least: np.ndarray):
        self.ids, self.k, self.least, self.marks = items.ids, k, least, items.marks
        self.documents, self.length = statistics.get(-1, 0), statistics.get(-2, 0)
        self.weights = items.counts * np.array([
            math.floor(1000 * math.log((2 * self.documents + 2) / (2 * statistics.get(term, 0) + 1)))
            for term in range(len(items.terms))], np.int64)
        self.levels = [np.maximum.reduceat(self.weights, np.arange(0, len(self.weights), size))
                       for size in ITEM_GROUPS]

    def parts(self, n: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight, by its count and the document's length."""
        norm = 75 + 25 * n * self.documents // self.length
        return 1_000_000_000 * count // (1000 * count + 12 * norm)

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(self.k, self.least)
        for batch in batches:
            self.visit(batch, best)
        if len(best.item):
            yield pa.RecordBatch.from_pydict({
                "item": pa.array(best.item.astype(np.int32)), "doc_id": pa.array(best.doc), "score": pa.array(best.score)})

    def visit(self, batch: pa.RecordBatch, best: Best) -> None:
        """Search a batch of documents."""
        size = self.weights.shape[1]
        term = np.asarray(batch.column("terms").flatten()).astype(np.int64)
        texts = np.diff(np.asarray(batch.column("terms").offsets))
        n = np.asarray(batch.column("n"))
        doc = np.repeat(np.arange(len(n)), texts)
        part = self.parts(n[doc], np.asarray(batch.column("counts").flatten()).astype(np.int64))
        # Texts with the same frequent terms and then those of similar length stand side by side.
        marks = np.zeros(len(n), np.int64)
        bit = np.zeros(size, np.int64)
        bit[self.marks] = 1 << np.arange(len(self.marks))[::-1]
        np.add.at(marks, doc, bit[term])
        order = np.lexsort((n, marks))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        ids = np.asarray(batch.column("doc_id"))[order]
        large, small = DOCUMENT_GROUPS
        # Single documents, small groups and large groups, each with its terms.
        trees = [_maxima(place[doc] // width, term, part, size) for width in (1, small, large)]
        edges = [np.searchsorted(group, np.arange(-(-len(n) // width) + 1))
                 for (group, _, _), width in zip(trees, (1, small, large))]

        def bound(level: int, group: int, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
            _, terms, parts = trees[level]
            own = slice(edges[level][group], edges[level][group + 1])
            return weights[np.ix_(rows, terms[own])] @ parts[own]

        for upper in range(len(edges[2]) - 1):
            found = []
            weakest = [np.minimum.reduceat(best.least, np.arange(0, len(best.least), width)) for width in ITEM_GROUPS]
            groups = np.arange(len(self.levels[0]))
            groups = groups[bound(2, upper, self.levels[0], groups) >= weakest[0]]
            inner = _members(groups, ITEM_GROUPS[0] // ITEM_GROUPS[1], len(self.levels[1]))
            if not len(inner):
                continue
            for lower in range(upper * large // small, min((upper + 1) * large // small, len(edges[1]) - 1)):
                open_ = inner[bound(1, lower, self.levels[1], inner) >= weakest[1][inner]]
                items = _members(open_, ITEM_GROUPS[1], len(self.weights))
                if len(items):
                    items = items[bound(1, lower, self.weights, items) >= best.least[items]]
                if not len(items):
                    continue
                own = slice(edges[1][lower], edges[1][lower + 1])
                columns = trees[1][1][own]
                first, last = lower * small, min((lower + 1) * small, len(n))
                single = slice(edges[0][first], edges[0][last])
                parts = np.zeros((len(columns), last - first), np.int64)
                parts[np.searchsorted(columns, trees[0][1][single]), trees[0][0][single] - first] = trees[0][2][single]
                scores = self.weights[np.ix_(items, columns)] @ parts
                a, b = np.nonzero((scores >= best.least[items, None]) & (scores > 0))
                found.append((items[a], ids[first + b], scores[a, b]))
            if found:
                best.add(found)


def _members(groups: np.ndarray, size: int, total: int) -> np.ndarray:
    members = (groups[:, None] * size + np.arange(size)).ravel()
    return members[members < total]


def _blocks(items: DataFrame) -> Iterator[Items]:
    """Items in blocks whose tables of items and terms have ``BLOCK_CELLS`` cells or one item."""
    rows, terms = [], 0
    for item_id, text in items.toLocalIterator():
        own = len(text) // 2 + 1
        if rows and (len(rows) + 1) * (terms + own) > BLOCK_CELLS:
            yield Items(rows)
            rows, terms = [], 0
        rows.append((item_id, text))
        terms += own
    if rows:
        yield Items(rows)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id", item_text: str = "text",
           doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    Equal scores go by ascending document id, a whole number.
    """
    spark = docs.sparkSession
    scratch = Materialized(spark, "search", keep=1 << 30)
    id_type = items.schema[item_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(doc_text).alias("text"))
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    results = [spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")]
    for block in _blocks(wanted.where(F.lower("text").rlike(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")).orderBy("item_id", "text")):
        shared = spark.sparkContext.broadcast(block)
        counted = scratch.write(texts.mapInArrow(
            lambda batches, shared=shared: shared.value.count(batches),
            "doc_id long, n long, terms array<int>, counts array<int>"))
        statistics = dict(counted.mapInArrow(_statistics, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
        named = counted.where("doc_id is not null and size(terms) > 0")

        def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
            task = spark.sparkContext.broadcast(Search(block, statistics, k, least))
            return _top(rows.mapInArrow(lambda batches: task.value.run(batches), "item int, doc_id long, score long"), k)

        least = np.zeros(len(block.ids), np.int64)
        share = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
        for item, score in best(share, least).where(F.col("rank") == k).select("item", "score").collect():
            least[item] = score
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item int, item_id {id_type}")
        results.append(scratch.write(best(named, least).join(names, "item").select("item_id", "rank", "doc_id", "score")))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that best match each item of ``benchmark``."""
    return search(spark.read.parquet(f"{base_dir}/benchmark.parquet"), spark.read.parquet(f"{base_dir}/documents.parquet"))
