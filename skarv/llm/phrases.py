"""Phrases whose words stand together more often than chance, mined relation by relation.

The method is SETM's.  For each length there is a relation of *occurrences*:
where in which text a frequent phrase of that length stands, sorted by place.

1. Words are counted per language; the places of the frequent ones are the
   first relation.
2. Two occurrences whose places follow each other are merge-joined: a phrase of
   ``k`` words and the one that starts a word later give one of ``k + 1`` words.
3. The joined phrases are counted per group.  A semi-join with the frequent
   groups leaves the next relation, which is stored, and so on.

A text is never split between tasks, so sorted relations join where they lie and
only counts are shuffled, added up within each task before.  Most phrases are rare,
so they are first counted by a cell of 30 bits of their 64-bit name, in some two bytes
each; what stands behind a name, its text or its parts, is only shuffled for names in
frequent cells.  These are passed on as a sketch of fixed size, which may let a rare
phrase pass but never drops a frequent one; the exact count that follows drops it.

A phrase's score compares how often its parts would meet by chance: with the
counts ``a`` of the phrase, ``l`` and ``r`` of the parts of a cut and ``n`` of all
words, ``floor(1000 * a * n / (l * r))`` at the cut where this is least.

Texts are cut into pieces at ``. , ; : ! ?`` and line ends and pieces into words at
spaces and tabs, with A to Z in lower case; no phrase crosses a piece.  Defined
results: a null text has no words; a null language is ``und``; repeated rows
count each; an empty table gives no phrases; other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skarv.llm.count_min import members, repeated_keys
from skarv.llm.near_duplicates import LOWER
from skarv.llm.text_arrays import binary_column, mix64, slices, substrings, word_hashes, words
from skarv.session import Materialized, arrow_batches

LEAST_COUNT = 100
LONGEST = 5
SALTS = 64
HELD_TEXTS = 1000
#: Frequent phrases that a task counts before it hands them over.
HELD_PHRASES = 1 << 19
#: Words or phrases whose cells a task adds up before it hands them over.
HELD_CELLS = 1 << 19
#: The cell of a name is its first 30 bits, the block of a cell its first 14, the share of a name its first 12.
CELL, BLOCK, SHARE = np.uint64(64 - 30), np.uint32(30 - 14), np.uint64(64 - 12)

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_PARTS_WORDS = _ENDS_PIECE.copy()
_PARTS_WORDS[[*b" \t"]] = True


class Words:
    """The words of a slice of texts: ``key`` names each with its language.

    ``place`` counts the words of a text and leaves one number out between two
    pieces, so only neighbours within a piece have places that follow each other.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray):
        self.data = data = LOWER[data]
        self.start, self.end, self.first = words(data, bounds, _PARTS_WORDS)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.first))
        self.key = mix64(word_hashes(data, self.start, self.end) ^ languages[self.text])
        piece = np.r_[0, np.cumsum(_ENDS_PIECE[data])][self.start]
        at = np.arange(len(piece)) + np.cumsum(np.r_[0, piece[1:] != piece[:-1]][:len(piece)])
        self.place = at - at[self.first[self.text]]


def _language_keys(column: pa.Array) -> np.ndarray:
    names = column.dictionary_encode()
    keys = [word_hashes(np.frombuffer(name.encode(), np.uint8), np.array([0]), np.array([len(name.encode())]))[0]
            for name in names.dictionary.to_pylist()]
    return mix64(np.array(keys, np.uint64) + np.uint64(1))[np.asarray(names.indices)]


def _batch_words(batch: pa.RecordBatch) -> Iterator[tuple[int, Words]]:
    """Each slice of a batch with its first row."""
    languages = _language_keys(batch.column("lang"))
    for row, data, bounds in slices(binary_column(batch.column("text"))):
        yield row, Words(data, bounds, languages[row: row + len(bounds) - 1])


def word_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The names of all words of each slice of texts."""
    for _, found in _batch_words(batch):
        yield found.key


def _occurrences(place: np.ndarray, phrase: np.ndarray, text: np.ndarray, texts: int) -> pa.RecordBatch:
    """One row per text; its occurrences stay sorted by place."""
    ends = pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32())
    return pa.RecordBatch.from_pydict({
        "place": pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32))),
        "phrase": pa.ListArray.from_arrays(ends, pa.array(phrase.view(np.int64)))})


def adjacent(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge-join a batch of occurrences with itself at the next place.

    Gives the place, the phrase there, the phrase one place on, and the text.
    """
    places, phrases = batch.column("place"), np.asarray(batch.column("phrase").flatten()).view(np.uint64)
    text = np.asarray(pc.list_parent_indices(places))
    place = np.asarray(places.flatten())
    at = np.flatnonzero((place[1:] == place[:-1] + 1) & (text[1:] == text[:-1]))
    return place[at], phrases[at], phrases[at + 1], text[at]


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of ``HELD_TEXTS`` texts at a time, to bound what a task holds in arrays."""
    for batch in batches:
        for at in range(0, batch.num_rows, HELD_TEXTS):
            yield batch.slice(at, HELD_TEXTS)


def joined_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The name of the phrase that starts with one phrase and ends with the other."""
    return mix64(first * np.uint64(3) + mix64(second))


def joined_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The names of all joined phrases of some texts at a time."""
    for some in _held([batch]):
        _, first, second, _ = adjacent(some)
        yield joined_key(first, second)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each run of values."""
    ends = np.r_[starts, len(values)].astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and where each row's start and the last one's end."""
    column = column.cast(pa.binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]].view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def count_cells(keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> object:
    """``block, cells, n``: how often the cells of a block occur; 255 stands for any greater number too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            cell, n = np.unique(np.concatenate(held), return_counts=True)
            block = cell >> BLOCK
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            return pa.RecordBatch.from_pydict({
                "block": pa.array(block[starts].astype(np.int32)), "cells": _packed(cell.astype(np.uint16), starts),
                "n": _packed(np.minimum(n, 255).astype(np.uint8), starts)})

        for batch in batches:
            for keys in keys_of(batch):
                held.append((keys >> CELL).astype(np.uint32))
                size += len(keys)
                if size >= HELD_CELLS:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    return count


def frequent_cells(least: int) -> object:
    """``cell``: those counted ``least`` times, from counts that are sorted by block."""
    times = np.arange(256)
    times[255] = max(least, 255)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = 0, np.zeros(1 << int(BLOCK), np.int64)

        def frequent() -> np.ndarray:
            return (block << int(BLOCK)) + np.flatnonzero(counts >= least)

        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = np.asarray(batch.column("block"))
            (cells, ends), (n, _) = _unpacked(batch.column("cells"), np.uint16), _unpacked(batch.column("n"), np.uint8)
            found = []
            starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(blocks)]):
                if blocks[start] != block:
                    found.append(frequent())
                    block = int(blocks[start])
                    counts[:] = 0
                own = slice(ends[start], ends[end])
                np.add.at(counts, cells[own], times[n[own]])
            if found:
                yield pa.RecordBatch.from_pydict({"cell": pa.array(np.concatenate(found))})
        yield pa.RecordBatch.from_pydict({"cell": pa.array(frequent())})

    return merge


def _frequent(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int):
    """A broadcast sketch, of a fixed size, that passes all names found ``least`` times and few others."""
    counts = rows.mapInArrow(count_cells(keys_of), "block int, cells binary, n binary")
    cells = counts.repartition("block").sortWithinPartitions("block").mapInArrow(frequent_cells(least), "cell long")
    return rows.sparkSession.sparkContext.broadcast(
        repeated_keys(cells, lambda batch: [members(batch.column(0))], cells_log2=27))


def _passing(frequent, keys: np.ndarray) -> np.ndarray:
    return frequent.value.repeated(keys >> CELL)


def _words_added_up(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """``lang, phrase, id, n`` with the counts of equal words summed, sorted by name."""
    found = pa.Table.from_batches(held).group_by(["lang", "phrase", "id"], use_threads=False).aggregate([("n", "sum")])
    found = found.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "id", "n"]).combine_chunks().to_batches()[0]
    return found.take(pa.array(np.argsort(_names(found), kind="stable")))


def _names(found: pa.RecordBatch) -> np.ndarray:
    """The names of words; 0 where a row counts all words of a language."""
    return np.asarray(found.column("id").fill_null(0)).view(np.uint64)


def _named_words(frequent) -> object:
    """``share, lang, phrase, id, n``: a task's frequent words, those of a share in one row.

    The first share also has words without phrase, which count all words of a language.
    """

    def dealt(found: pa.RecordBatch) -> pa.RecordBatch:
        share, starts = np.unique(_names(found) >> SHARE, return_index=True)
        ends = pa.array(np.r_[starts, found.num_rows], pa.int32())
        return pa.RecordBatch.from_pydict({"share": pa.array(share.astype(np.int32)), **{
            name: pa.ListArray.from_arrays(ends, found.column(name)) for name in found.schema.names}})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            languages = batch.column("lang").cast(pa.string())
            for row, found in _batch_words(batch):
                known = np.flatnonzero(_passing(frequent, found.key))
                key, at, n = np.unique(found.key[known], return_index=True, return_counts=True)
                at = known[at]
                texts = len(found.first) - 1
                held += [pa.RecordBatch.from_pydict({
                    "lang": languages.take(pa.array(row + found.text[at])),
                    "phrase": substrings(found.data, found.start[at], found.end[at]).cast(pa.string()),
                    "id": pa.array(key.view(np.int64)), "n": pa.array(n)}), pa.RecordBatch.from_pydict({
                        "lang": languages.slice(row, texts), "phrase": pa.nulls(texts, pa.string()),
                        "id": pa.nulls(texts, pa.int64()), "n": pa.array(np.diff(found.first))})]
                size += len(key) + texts
                if size >= HELD_PHRASES:
                    held = [_words_added_up(held)]
                    size = held[0].num_rows
                    if size >= HELD_PHRASES // 2:
                        yield dealt(held[0])
                        held, size = [], 0
        if size:
            yield dealt(_words_added_up(held))

    return name


def _frequent_words(least: int) -> object:
    """``lang, phrase, id, n`` of the words counted ``least`` times and of all words, from rows sorted by share."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = {"lang": pa.string(), "phrase": pa.string(), "id": pa.int64(), "n": pa.int64()}
            new = pa.RecordBatch.from_pydict({
                name: batch.column(name).flatten().cast(kind) for name, kind in kinds.items()})
            found = _words_added_up([*held, new])
            # The last share may go on in the next batch; those before it are complete.
            done = np.searchsorted(_names(found) >> SHARE, np.uint64(batch.column("share")[-1].as_py()))
            yield frequent(found.slice(0, done))
            held = [found.slice(done)]
        if held:
            yield frequent(held[0])

    def frequent(found: pa.RecordBatch) -> pa.RecordBatch:
        return found.filter(pc.or_(pc.is_null(found.column("phrase")), pc.greater_equal(found.column("n"), least)))

    return add_up


def _summed(key: np.ndarray, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up the counts of equal phrases, sorted by name."""
    order = np.argsort(key, kind="stable")
    key, first, second, n = key[order], first[order], second[order], n[order]
    # Pairs that share a name by chance are still counted apart.
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    at = np.flatnonzero(new)
    return key[at], first[at], second[at], np.diff(np.r_[0, np.cumsum(n)][np.r_[at, len(key)]])


def _joined_parts(frequent) -> object:
    """``id, first, second, n`` of a task's frequent joined phrases, once each unless there are very many."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            *names, n = held[0]
            return pa.RecordBatch.from_pydict({
                **{name: pa.array(values.view(np.int64)) for name, values in zip(("id", "first", "second"), names)},
                "n": pa.array(n)})

        for batch in _held(batches):
            _, first, second, _ = adjacent(batch)
            key = joined_key(first, second)
            known = _passing(frequent, key)
            held.append(_summed(key[known], first[known], second[known], np.ones(known.sum(), np.int64)))
            size += len(held[-1][0])
            if size >= HELD_PHRASES:
                held = [_summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size >= HELD_PHRASES // 2:
                    yield flush()
                    held, size = [], 0
        if size:
            held = [_summed(*map(np.concatenate, zip(*held)))]
            yield flush()

    return parts


def _dealt(parts: Callable) -> object:
    """``share, first, second, n``: the parts of all phrases of a share in one row, sorted by name."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in parts(batches):
            names = np.asarray(found.column("id")).view(np.uint64)
            share, starts = np.unique(names >> SHARE, return_index=True)
            yield pa.RecordBatch.from_pydict({"share": pa.array(share.astype(np.int32)), **{
                name: _packed(np.asarray(found.column(name)), starts) for name in ("first", "second", "n")}})

    return pack


def _frequent_parts(least: int) -> object:
    """``id, first, second, n`` of the phrases counted ``least`` times, from parts that are sorted by share."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def frequent(key: np.ndarray, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            often = n >= least
            return pa.RecordBatch.from_pydict({
                "id": pa.array(key[often].view(np.int64)), "first": pa.array(first[often].view(np.int64)),
                "second": pa.array(second[often].view(np.int64)), "n": pa.array(n[often])})

        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = (_unpacked(batch.column(name), np.uint64)[0] for name in ("first", "second"))
            new = joined_key(first, second), first, second, _unpacked(batch.column("n"), np.int64)[0]
            held = _summed(*map(np.concatenate, zip(held, new)))
            # The last share may go on in the next batch; those before it are complete.
            done = np.searchsorted(held[0] >> SHARE, np.uint64(batch.column("share")[-1].as_py()))
            yield frequent(*(values[:done] for values in held))
            held = tuple(values[done:] for values in held)
        yield frequent(*held)

    return add_up


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                     longest: int = LONGEST) -> DataFrame:
    """Every phrase of 1 to ``longest`` words that occurs ``least`` times in a language.

    Columns: ``lang``, ``phrase``, ``n`` (its occurrences), ``words`` (those of the
    language), ``left`` and ``right`` (occurrences of the parts before and after
    each cut), and ``longer`` (the most occurrences of a phrase that has one word
    more at either end, or null).
    """
    scratch = Materialized(docs.sparkSession, "phrases", keep=1 << 30)
    relations = Materialized(docs.sparkSession, "occurrences", keep=1)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    wanted = _frequent(texts, word_keys, least)
    named = texts.mapInArrow(
        _named_words(wanted), "share int, lang array<string>, phrase array<string>, id array<long>, n array<long>")
    counted = scratch.write(named.repartition("share").sortWithinPartitions("share")
                            .mapInArrow(_frequent_words(least), "lang string, phrase string, id long, n long"))
    totals = counted.where("phrase is null").select("lang", F.col("n").alias("words"))
    none = F.array().cast("array<bigint>")
    levels = [scratch.write(counted.where("phrase is not null").select(
        "id", "lang", "phrase", "n", none.alias("left"), none.alias("right"),
        F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("second")))]

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in _batch_words(batch):
                keep = _passing(wanted, found.key)
                yield _occurrences(found.place[keep], found.key[keep], found.text[keep], len(found.first) - 1)

    relation = "place array<int>, phrase array<long>"
    held = relations.write(texts.mapInArrow(known_words, relation))
    for length in range(2, longest + 1):
        common = _frequent(held, joined_keys, least)
        counts = (held.mapInArrow(_dealt(_joined_parts(common)), "share int, first binary, second binary, n binary")
                  .repartition("share").sortWithinPartitions("share")
                  .mapInArrow(_frequent_parts(least), "id long, first long, second long, n long"))
        before, after = levels[-1].alias("before"), levels[-1].alias("after")
        levels.append(scratch.write(
            counts.alias("own").join(before, F.expr("own.first = before.id")).join(after, F.expr("own.second = after.id"))
            .selectExpr("own.id", "before.lang", "concat(before.phrase, ' ', substring_index(after.phrase, ' ', -1)) phrase",
                        "own.n", "concat(before.left, array(before.n)) left", "concat(array(after.n), after.right) right",
                        "own.first", "own.second")))
        if length < longest:
            held = relations.write(held.mapInArrow(_semi_join(common), relation))

    relations.close()
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    longer = (every.select(F.explode(F.array("first", "second")).alias("id"), "n").where("id is not null")
              .groupBy("id").agg(F.max("n").alias("longer")))
    return every.join(longer, "id", "left").join(totals, "lang").select(
        "lang", "phrase", "n", "words", "left", "right", "longer")


def _semi_join(frequent) -> object:
    """Joined occurrences of frequent phrases alone."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches):
            place, first, second, text = adjacent(batch)
            key = joined_key(first, second)
            known = _passing(frequent, key)
            yield _occurrences(place[known], key[known], text[known], batch.num_rows)

    return keep


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                 longest: int = LONGEST, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by score: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that always stands within a longer frequent one is left out.  Equal
    scores go by count, then by the phrase's bytes.
    """
    with arrow_batches(docs.sparkSession, HELD_TEXTS):
        found = frequent_phrases(docs, text_col, lang_col, least, longest)
    # Counts are multiplied as decimals of 38 digits; `div` drops the remainder.
    cuts = """array_min(transform(left, (l, i) -> struct(
        (1000 * cast(n as decimal(19)) * cast(words as decimal(19)))
            div (cast(l as decimal(19)) * cast(right[i] as decimal(19))) as score,
        i as cut, l, right[i] as r)))"""
    scored = found.where("size(left) > 0 and (longer is null or longer < n)").withColumn("best", F.expr(cuts)).select(
        "lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", F.col("words").alias("n"), "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task sorts all its phrases.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    short = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("lang", "text")
    return collocations(docs).withColumn("rank", F.col("rank").cast("long"))
