"""Removal of byte strings that stand anywhere else in a corpus, by common-prefix intervals.

Every byte covered by a string of ``length`` bytes that also starts at another
place (another text or the same one) is removed.  Strings are judged on the
input, so of two copies none stays.

How it works: each string is named by its *anchor*, the run of ``ANCHOR`` bytes
in it with the least hash.  Equal strings have equal anchors at the same place,
so a suffix array needs only the suffixes that start at an anchor.

1. Anchors that a count-min sketch finds only once are dropped.  Neighbouring
   strings with one anchor form a run; runs are grouped by a 128-bit digest.
   What repeats as a whole run is settled.
2. Of the rest, the suffixes of equal anchors meet in one task, with one copy of
   each repeated run.  They are sorted, and a scan with a stack turns the common
   prefixes of neighbours into a tree of intervals.  In each interval the bytes
   before the anchors are compared: suffixes that agree far enough to the left
   form a repeat group, of which every occurrence is reported.
3. An anchor with more than ``CROWD`` different runs would be too much for one
   task.  Its strings are counted one by one instead, combined before the shuffle.

Defined results: a null text counts as an empty one; texts under ``length`` bytes
lose nothing; copies of a row are texts like any other; rows without an id are
treated like the others; an empty table gives an empty result.  Input columns
pass through; columns named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skarv.llm.count_min import members, repeated_keys
from skarv.llm.text_arrays import BYTE_VALUES, RollingHash, slices, sliding_min
from skarv.session import Materialized

LENGTH = 200
ANCHOR = 72
CROWD = 4096

_FIRST, _SECOND = RollingHash(31), RollingHash(32)
_PLACE = np.uint64((1 << 30) - 1)  # no text has more bytes
_NO_BYTE = 0xFF  # never part of UTF-8, so it equals no byte of a text


class Runs:
    """Runs of neighbouring strings that share one anchor, in a slice of texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.data, self.bounds, self.length = data, bounds, length
        self.anchor_bytes = min(ANCHOR, length)
        n = len(data) - length + 1
        if n <= 0:
            self.start = self.end = self.place = self.text = np.zeros(0, np.int64)
            self.anchor = np.zeros(0, np.uint64)
            self.one = self.two = np.zeros(1, np.uint64)
            return
        values = BYTE_VALUES[data]
        self.one, self.two = _FIRST.prefix(values), _SECOND.prefix(values)
        at = np.arange(len(data) - self.anchor_bytes + 1)
        anchors = _FIRST.ranges(self.one, at, at + self.anchor_bytes)
        # The place in the low bits makes the leftmost of equal anchors the least.
        least = sliding_min(anchors & ~_PLACE | at.astype(np.uint64), length - self.anchor_bytes + 1)
        place = (least & _PLACE).astype(np.int64)
        new = np.ones(n, dtype=bool)
        new[1:] = place[1:] != place[:-1]
        # Strings that reach into the next text don't count.
        inside = np.zeros(n + 1, dtype=np.int8)
        long = np.flatnonzero(np.diff(bounds) >= length)
        np.add.at(inside, bounds[long], 1)
        np.add.at(inside, bounds[long + 1] - length + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        new[1:] |= inside[1:] != inside[:-1]
        new[bounds[long]] = True
        heads = np.flatnonzero(new)
        ends = np.r_[heads[1:], n]
        heads, ends = heads[inside[heads]], ends[inside[heads]]
        self.start, self.end, self.place = heads, ends, place[heads]
        self.anchor = anchors[self.place]
        self.text = np.searchsorted(bounds, heads, side="right") - 1

    def digests(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128 bits for the bytes of the strings starting in ``[start, end)``."""
        last = end + self.length - 1
        return _FIRST.ranges(self.one, start, last), _SECOND.ranges(self.two, start, last)

    def around(self, which: np.ndarray) -> np.ndarray:
        """The bytes around anchors that a string with this anchor can hold, one row each."""
        before = self.length - self.anchor_bytes
        at = self.place[which][:, None] + np.arange(-before, self.length)
        text = self.text[which]
        outside = (at < self.bounds[text][:, None]) | (at >= self.bounds[text + 1][:, None])
        return np.where(outside, np.uint8(_NO_BYTE), self.data[np.clip(at, 0, len(self.data) - 1)])


def common_prefixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows of bytes, and how much each shares with the next in it."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    differ = rows[order[1:]] != rows[order[:-1]]
    return order, np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])


def prefix_intervals(shared: np.ndarray, least: int) -> np.ndarray:
    """Intervals of a sorted suffix array: rows of common prefix, first and last suffix.

    ``shared`` has the common prefix of each suffix with the next one; only
    intervals that share ``least`` bytes or more are reported.
    """
    found, stack = [], []
    for i, now in enumerate([*shared.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > now:
            depth, first = stack.pop()
            found.append((depth, first, i))
        if now >= least and (not stack or stack[-1][0] < now):
            stack.append((now, first))
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last]`` for each pair; no range is empty."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.r_[np.minimum(levels[-1][:-half], levels[-1][half:]), levels[-1][-half:]])
    level = np.frexp(last - first)[1] - 1
    table = np.stack(levels)
    return np.minimum(table[level, first], table[level, last - (1 << level)])


def repeat_groups(around: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All occurrences of repeated strings among the surroundings of anchors.

    Returns the number of the group, the row of ``around``, and how many bytes
    before and from the anchor on the row shares with another one of its group.
    """
    before = around.shape[1] - length
    order, shared = common_prefixes(around[:, before:])
    intervals = prefix_intervals(shared, length - before)
    left_order, left_shared = common_prefixes(around[:, :before][:, ::-1]) if before else (order, shared * 0)
    rank = np.empty(len(around), dtype=np.int64)
    rank[left_order] = np.arange(len(around))

    sizes = intervals[:, 2] - intervals[:, 1] + 1
    number = np.repeat(np.arange(len(intervals)), sizes)
    row = order[np.arange(len(number)) + np.repeat(intervals[:, 1] - np.cumsum(sizes) + sizes, sizes)]
    sort = np.lexsort((rank[row], number))
    row, after = row[sort], intervals[number, 0]
    # Neighbours to the left within an interval; -1 parts groups that differ too early.
    agree = np.full(len(row) + 1, -1, dtype=np.int64)
    same = np.flatnonzero(number[1:] == number[:-1])
    if len(same):
        agree[same + 1] = _range_min(left_shared, rank[row[same]], rank[row[same + 1]])
    agree[1:-1][agree[1:-1] < length - after[1:]] = -1
    group = np.cumsum(agree[:-1] < 0)
    back = np.maximum(agree[:-1], agree[1:])
    keep = back >= 0
    return group[keep], row[keep], back[keep], after[keep]


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables in which no group of equal keys is cut, from batches sorted by ``key``."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        keys = np.asarray(table.column(key))
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held:
        yield held


def _surroundings(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(table.num_rows, -1)


def _pieces(table: pa.Table, row: np.ndarray, start: np.ndarray, number: np.ndarray) -> dict[str, pa.Array]:
    column = lambda name: np.asarray(table.column(name))[row]
    return {"place": pa.array(column("place")), "start": pa.array(start), "number": pa.array(number)}


def repeated_pieces(texts: DataFrame, length: int, scratch: Materialized, crowd: int = CROWD) -> DataFrame:
    """Where strings repeat: ``number`` of them from byte ``start`` on in the text of ``place``.

    ``texts`` has ``text`` and ``place``, a 64-bit name of the row.
    """
    spark = texts.sparkSession

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, bounds in slices(batch.column("text")):
            yield Runs(data, bounds, length).anchor

    repeated = spark.sparkContext.broadcast(repeated_keys(texts.select("text"), anchors))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.asarray(batch.column("place"))
            for row, data, bounds in slices(batch.column("text")):
                runs = Runs(data, bounds, length)
                keep = repeated.value.repeated(runs.anchor)
                one, two = runs.digests(runs.start[keep], runs.end[keep])
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(runs.anchor[keep].view(np.int64)), "one": pa.array(one.view(np.int64)),
                    "two": pa.array(two.view(np.int64)), "place": pa.array(place[row + runs.text[keep]])})

    known = scratch.write(texts.select("place", "text").mapInArrow(name, "anchor long, one long, two long, place long")
                          .groupBy("anchor", "one", "two").agg(F.count("*").alias("n"), F.min("place").alias("place")))

    def sketch(keys: DataFrame):
        return spark.sparkContext.broadcast(repeated_keys(
            keys, lambda batch: [members(batch.column(0))], cells_log2=26))

    mixed = sketch(known.groupBy("anchor").count().where("count > 1").select("anchor"))
    alone = sketch(known.where("n = 1").select(F.expr("one ^ two")))
    copy = sketch(known.where("n > 1").select(F.expr("one ^ place")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.asarray(batch.column("place"))
            for row, data, bounds in slices(batch.column("text")):
                runs = Runs(data, bounds, length)
                keep = np.flatnonzero(repeated.value.repeated(runs.anchor))
                start, end, text = runs.start[keep], runs.end[keep], runs.text[keep]
                one, two = runs.digests(start, end)
                asks = alone.value.repeated(one ^ two)
                own = place[row + text]
                offers = ~asks & mixed.value.repeated(runs.anchor[keep]) & copy.value.repeated(one ^ own.view(np.uint64))
                # Settled runs that follow each other leave as one piece.
                a, b, t = start[~asks], end[~asks], text[~asks]
                new = np.ones(len(a), dtype=bool)
                new[1:] = (a[1:] != b[:-1]) | (t[1:] != t[:-1])
                heads = np.flatnonzero(new)
                until = b[np.r_[heads[1:], len(a)] - 1] if len(a) else b
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array(place[row + t[heads]]), "start": pa.array(a[heads] - bounds[t[heads]]),
                    "number": pa.array(until - a[heads]), "asks": pa.nulls(len(heads), pa.bool_()),
                    "anchor": pa.nulls(len(heads), pa.int64()), "at": pa.nulls(len(heads), pa.int64()),
                    "around": pa.nulls(len(heads), pa.binary())})
                chosen = np.flatnonzero(asks | offers)
                yield pa.RecordBatch.from_pydict({
                    "place": pa.array(own[chosen]), "start": pa.array(start[chosen] - bounds[text[chosen]]),
                    "number": pa.array(end[chosen] - start[chosen]), "asks": pa.array(asks[chosen]),
                    "anchor": pa.array(runs.anchor[keep[chosen]].view(np.int64)),
                    "at": pa.array(runs.place[keep[chosen]] - bounds[text[chosen]]),
                    "around": pa.array([r.tobytes() for r in runs.around(keep[chosen])], pa.binary())})

    found = scratch.write(texts.select("place", "text").mapInArrow(
        describe, "place long, start long, number long, asks boolean, anchor long, at long, around binary"))
    suffixes = found.where("asks is not null")
    crowded = scratch.write(suffixes.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "anchor"):
            _, row, back, after = repeat_groups(_surroundings(table), length)
            at, start, number, asks = (np.asarray(table.column(c))[row] for c in ("at", "start", "number", "asks"))
            first = np.maximum(at - back, start)
            last = np.minimum(at + after - length + 1, start + number)
            keep = asks & (last > first)
            pieces = np.unique(np.stack([row, first, last - first])[:, keep], axis=1)
            yield pa.RecordBatch.from_pydict(_pieces(table, *pieces))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = _surroundings(batch)
            for low in range(0, len(around), 1000):
                part = batch.slice(low, 1000)
                at, start, number = (np.asarray(part.column(c)) for c in ("at", "start", "number"))
                row = np.repeat(np.arange(len(at)), number)
                first = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                width = around.shape[1]
                begin = row * width + width - length + first - at[row]
                values = BYTE_VALUES[around[low: low + 1000].ravel()]
                one, two = (h.ranges(h.prefix(values), begin, begin + length) for h in (_FIRST, _SECOND))
                yield pa.RecordBatch.from_pydict({
                    "one": pa.array(one.view(np.int64)), "two": pa.array(two.view(np.int64)),
                    "asks": pa.array(np.asarray(part.column("asks"))[row]),
                    **_pieces(part, row, first, np.ones(len(row), np.int64))})

    piece = "place long, start long, number long"
    grouped = (suffixes.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(search, piece))
    single = scratch.write(suffixes.join(crowded, "anchor").mapInArrow(
        spell, f"one long, two long, asks boolean, {piece}"))
    often = scratch.write(single.groupBy("one", "two").count().where("count > 1").select("one", "two"))
    names = ["place", "start", "number"]
    return (found.where("asks is null").select(names).unionByName(grouped)
            .unionByName(single.where("asks").join(often, ["one", "two"]).select(names)))


def remove_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH,
                   crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``kept``, the bytes left of each text, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is binary, as a cut can fall inside a character.  ``n_spans``
    counts the removed stretches.
    """
    results = T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    docs = docs.drop(*results.names)
    scratch = Materialized(docs.sparkSession, "repeat-groups", keep=8)
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.xxhash64(id_col, text).alias("place")
    pieces = repeated_pieces(docs.select(place, text.alias("text")), length, scratch, crowd)
    places = scratch.write(pieces.groupBy("place").agg(F.collect_set(F.struct("start", "number")).alias("pieces")))
    whole = docs.select(F.struct(*docs.columns).alias("row"), place).join(places, "place", "left").select("row", "pieces")
    names = [*docs.columns, *results.names]
    at = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields, pieces = batch.column("row").flatten(), batch.column("pieces")
            for row, data, bounds in slices(fields[at]):
                own = pieces.slice(row, len(bounds) - 1)
                of = np.repeat(bounds[:-1], own.value_lengths().fill_null(0))
                start, number = (np.asarray(c) for c in own.flatten().flatten())
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, of + start, 1)
                np.add.at(change, of + start + number + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                new = gone.copy()
                new[1:] &= ~gone[:-1]
                heads = bounds[:-1][np.diff(bounds) > 0]
                new[heads] = gone[heads]
                removed, spans = (np.diff(np.r_[0, np.cumsum(x)][bounds]) for x in (gone, new))
                ends = np.r_[0, np.cumsum(~gone)][bounds]
                left = data[~gone].tobytes()
                yield pa.RecordBatch.from_arrays([
                    *(f.slice(row, len(bounds) - 1) for f in fields),
                    pa.array([left[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                    pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans)], names)

    return whole.mapInArrow(cut, T.StructType([*docs.schema.fields, *results.fields]))


def repeated_bytes(spark, base_dir: str) -> DataFrame:
    """Per document, how many bytes repeat elsewhere, in how many stretches, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
