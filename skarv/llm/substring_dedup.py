"""Removal of word passages that stand anywhere else in a corpus.

A *window* is ``window`` consecutive words of one text.  Every word covered by
a window whose word sequence also starts at another place (another text or the
same one) is removed.  Windows are judged on the input, so of two copies none
stays; keep one copy of whole documents with a near-duplicate stage before.

How it works: neighbouring windows are named by their *anchor*, the run of
``ANCHOR_WORDS`` words in the window with the least hash.  Equal windows have
equal anchors, so an anchor occurs at least as often as each of its windows.

1. Every task sketches its anchors; the merged count-min sketch overestimates
   how often each occurs.
2. The runs of windows under anchors estimated as repeated are grouped exactly
   by a 128-bit digest.  This tells which runs stand alone and which anchors
   have different surroundings; sketches take that to the third pass.
3. A run that certainly doesn't stand alone repeats as a whole.  The windows of
   the others are grouped exactly one by one, together with those of one copy
   of each repeated run that shares their anchor.  What is found twice goes back
   to its texts.

Defined results: a null text counts as an empty one and stays null; texts under
``window`` words lose nothing; copies of a row are texts like any other; an
empty table gives an empty result.  Input columns pass through unchanged;
columns named ``n_words`` or ``n_removed`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skarv.llm.count_min import Sketch, members, repeated_keys
from skarv.llm.text_arrays import RollingHash, binary_column, slices, sliding_min, word_hashes, words
from skarv.session import Materialized

WINDOW = 35
ANCHOR_WORDS = 12
#: Text that a task hashes at once; the hashes of its bytes and words take many times as much.
SLICE_BYTES = 1 << 18

_ANCHOR, _FIRST, _SECOND = RollingHash(11), RollingHash(12), RollingHash(13)
_PLACE = np.uint64((1 << 30) - 1)  # no text has more words


class Blocks:
    """Runs of neighbouring windows that share one anchor, in a slice of texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        starts, ends, first = words(data, bounds)
        values = word_hashes(data, starts, ends)
        run = min(ANCHOR_WORDS, window)
        self.window, self.first_word = window, first
        n = len(values) - window + 1
        if n <= 0:
            self.start = self.end = self.text = np.zeros(0, np.int64)
            self.anchor = np.zeros(0, np.uint64)
            self.one = self.two = np.zeros(1, np.uint64)
            return
        sums = _ANCHOR.prefix(values)
        at = np.arange(len(values) - run + 1)
        anchors = _ANCHOR.ranges(sums, at, at + run)
        # The place in the low bits makes the leftmost of equal anchors the least.
        least = sliding_min(anchors & ~_PLACE | (at.astype(np.uint64) & _PLACE), window - run + 1)
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        inside = np.flatnonzero(text_of[:n] == text_of[window - 1:])
        place = inside + (((least[inside] & _PLACE).astype(np.int64) - inside) & int(_PLACE))
        new = np.ones(len(inside), dtype=bool)
        new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)
        heads = np.flatnonzero(new)
        self.start = inside[heads]
        self.end = self.start + np.diff(np.r_[heads, len(inside)])
        self.anchor = anchors[place[heads]]
        self.text = text_of[self.start]
        self.one, self.two = _FIRST.prefix(values), _SECOND.prefix(values)

    def digests(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128 bits for the words of the windows starting in ``[start, end)``."""
        last = end + self.window - 1
        return _FIRST.ranges(self.one, start, last), _SECOND.ranges(self.two, start, last)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _windows(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``start`` to ``end``."""
    sizes = end - start
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def repeated_pieces(texts: DataFrame, window: int, scratch: Materialized) -> DataFrame:
    """Where windows repeat: ``(text_key, text_check, piece)`` for every distinct text.

    ``texts`` has ``text_key``, ``text_check`` and ``text``; ``piece`` packs the
    first window and the number of windows as ``start * 65536 + number``.
    """
    spark = texts.sparkSession

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, bounds in slices(batch.column("text"), SLICE_BYTES):
            yield Blocks(data, bounds, window).anchor

    repeated = spark.sparkContext.broadcast(repeated_keys(texts.select("text"), anchors))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.asarray(batch.column("text_key"))
            for row, data, bounds in slices(batch.column("text"), SLICE_BYTES):
                blocks = Blocks(data, bounds, window)
                keep = repeated.value.repeated(blocks.anchor)
                one, two = blocks.digests(blocks.start[keep], blocks.end[keep])
                yield pa.RecordBatch.from_pydict({
                    "anchor": _signed(blocks.anchor[keep]), "one": _signed(one), "two": _signed(two),
                    "text_key": pa.array(key[row + blocks.text[keep]])})

    known = scratch.write(texts.select("text_key", "text").mapInArrow(
        runs, "anchor long, one long, two long, text_key long")
        .groupBy("anchor", "one", "two").agg(F.count("*").alias("n"), F.min("text_key").alias("text_key")))

    def sketch(keys: DataFrame):
        return spark.sparkContext.broadcast(repeated_keys(
            keys, lambda batch: [members(batch.column(0))], cells_log2=26))

    mixed = sketch(known.groupBy("anchor").count().where("count > 1").select("anchor"))
    alone = sketch(known.where("n = 1").select(F.expr("one ^ two")))
    copy = sketch(known.where("n > 1").select(F.expr("one ^ text_key")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, check = np.asarray(batch.column("text_key")), np.asarray(batch.column("text_check"))
            for row, data, bounds in slices(batch.column("text"), SLICE_BYTES):
                blocks = Blocks(data, bounds, window)
                keep = np.flatnonzero(repeated.value.repeated(blocks.anchor))
                start, end = blocks.start[keep], blocks.end[keep]
                one, two = blocks.digests(start, end)
                asks = alone.value.repeated(one ^ two)
                own = key[row + blocks.text[keep]].view(np.uint64)
                offers = ~asks & mixed.value.repeated(blocks.anchor[keep]) & copy.value.repeated(one ^ own)
                asked, offered = _windows(start[asks], end[asks]), _windows(start[offers], end[offers])
                first = np.r_[start[~asks], asked, offered]
                last = np.r_[end[~asks], asked + 1, offered + 1]
                kind = np.repeat([0, 1, 2], [(~asks).sum(), len(asked), len(offered)])
                one, two = blocks.digests(first, last)
                text = np.searchsorted(blocks.first_word, first, side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "kind": pa.array(kind, pa.int32()),
                    "one": pa.array(one.view(np.int64), mask=kind == 0),
                    "two": pa.array(two.view(np.int64), mask=kind == 0),
                    "text_key": pa.array(key[row + text]), "text_check": pa.array(check[row + text]),
                    "piece": pa.array((first - blocks.first_word[text]) * 65536 + last - first)})

    found = scratch.write(texts.mapInArrow(
        pieces, "kind int, one long, two long, text_key long, text_check int, piece long"))
    place = ["text_key", "text_check", "piece"]
    # Written and read again, each side of the join has a shuffle of its own,
    # which adaptive execution can split where one passage is very common.
    often = scratch.write(found.where("kind > 0").groupBy("one", "two").count().where("count > 1").select("one", "two"))
    return found.where("kind = 0").select(place).unionByName(
        found.where("kind = 1").join(often, ["one", "two"]).select(place))


def _cut(data: np.ndarray, bounds: np.ndarray, pieces: list[np.ndarray], window: int,
         joined: bool) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts without the words of their pieces, with the numbers of words and removed words."""
    starts, ends, first = words(data, bounds)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    for word, own in zip(first, pieces):
        if len(own):
            np.add.at(change, word + (own >> 16), 1)
            np.add.at(change, word + (own >> 16) + (own & 65535) + window - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    removed = np.diff(np.r_[0, np.cumsum(gone)][first])
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    if joined:
        # A kept word takes the byte after it along, turned into one space, unless it is the last.
        kept = np.flatnonzero(~gone)
        last = np.ones(len(kept), dtype=bool)
        last[:-1] = text_of[kept[1:]] != text_of[kept[:-1]]
        data = data.copy()
        data[ends[kept][~last]] = 0x20
        edges[starts[kept]] += 1
        np.add.at(edges, ends[kept] + ~last, -1)
        keep = np.cumsum(edges[:-1]) > 0
    else:
        # A removed word takes the space after it along.
        until = np.r_[starts[1:], len(data)]
        until = np.minimum(until, bounds[text_of + 1]) if len(text_of) else until[:0]
        np.add.at(edges, starts[gone], 1)
        np.add.at(edges, until[gone], -1)
        keep = np.cumsum(edges[:-1]) == 0
    cuts = np.r_[0, np.cumsum(keep)][bounds]
    left = data[keep].tobytes()
    return [left[a:b] for a, b in zip(cuts[:-1], cuts[1:])], np.diff(first), removed


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW,
                   joined: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, plus ``n_words`` and ``n_removed``.

    ``joined`` puts one space between kept words; without it they keep the
    white space that followed them, and texts that lose nothing stay as they are.
    """
    spark = docs.sparkSession
    scratch = Materialized(spark, "repeats", keep=4)
    docs = docs.drop("n_words", "n_removed")
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = {"text_key": F.xxhash64(text), "text_check": F.hash(text)}
    texts = docs.select(text.alias("text"), *(c.alias(k) for k, c in keys.items()))
    places = (repeated_pieces(texts, window, scratch)
              .groupBy("text_key", "text_check").agg(F.collect_set("piece").alias("pieces")))

    names = docs.columns
    at = names.index(text_col)
    whole = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"),
                        *(c.alias(k) for k, c in keys.items()))
    joined_rows = whole.join(places, ["text_key", "text_check"], "left").select("row", "pieces")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch.column("row").flatten()
            pieces = batch.column("pieces")
            column, none = fields[at], fields[at].is_null()
            kept, n_words, n_removed = [], [], []
            for row, data, bounds in slices(binary_column(column), SLICE_BYTES):
                own = [np.asarray(pieces[i].values) if pieces[i].is_valid else np.zeros(0, np.int64)
                       for i in range(row, row + len(bounds) - 1)]
                texts, total, gone = _cut(data, bounds, own, window, joined)
                kept += texts
                n_words.append(total)
                n_removed.append(gone)
            fields[at] = pa.array(kept, pa.binary(), mask=np.asarray(none, dtype=bool)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*fields, pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed))],
                [*names, "n_words", "n_removed"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return joined_rows.mapInArrow(cut, schema)


def repeated_words(spark, base_dir: str) -> DataFrame:
    """Per document, how many words repeat elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    left = F.coalesce("text", F.lit("")).cast("binary")
    return remove_repeats(docs, joined=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
