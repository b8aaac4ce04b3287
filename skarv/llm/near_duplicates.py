"""Near-duplicate texts by an exact Jaccard join on word n-grams.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold; linked texts form groups.  The join is exact.

1. **Rare n-grams first.**  All n-grams have one order: those that a count-min
   sketch finds only once, then the others, each by hash.  Two similar sets
   share one of their first n-grams; how many count as first follows from the
   set's size and the threshold.  Those found only once can't be shared, so a
   text that has enough of its own drops out here.  The sketch only gets n-grams
   of low hash, enough for that; the rest count as shared.
2. **Families.**  Sets that share a first n-gram, directly or through others,
   form a family; no pair outside one can link.
3. **Tiles.**  A family too large for one block is cut by size band, and a
   large band by hash, into blocks of bounded size.  Pairs of blocks are searched
   for components: a hashed bitmap of each set bounds the overlap of two sets
   from above.  What the bitmaps connect forms new, much smaller families.
4. **Intersection.**  These are cut into tiles again, now with the sorted n-gram
   arrays, and the pairs that could link by their bitmaps are intersected.

Sets already connected are skipped in a tile, so a group of thousands of copies
costs one comparison each, and links leave a task as a spanning tree.

Words are runs of anything but ASCII white space, with A to Z in lower case.
Defined results: a text with fewer words than ``n`` has its whole word sequence
as its only n-gram; a null text or one without words has an empty set and links
with nothing; equal sets always link.  Rows without an id stay in the result
but never name a group.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skarv.graph.components import connected_nodes
from skarv.llm.count_min import CELLS_LOG2, members, repeated_keys
from skarv.llm.text_arrays import RollingHash, mix64, slices, word_hashes, words
from skarv.session import Materialized

BLOCK_SETS = 1024
BITMAP_WORDS = 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32
_GRAM = RollingHash(21)


def gram_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """The sorted distinct hashed word n-grams of each text."""
    data = LOWER[data]
    starts, ends, first = words(data, bounds)
    sums = _GRAM.prefix(word_hashes(data, starts, ends))
    at = np.arange(len(starts))
    grams = _GRAM.ranges(sums, at, np.minimum(at + n, len(starts)))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            own = np.sort(grams[a: b - n + 1])
            new = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            sets.append(own[new])
        else:
            sets.append(_GRAM.ranges(sums, np.array([a]), np.array([b])) if b > a else grams[:0])
    return sets


def first_shared(grams: np.ndarray, repeated: np.ndarray, percent: int) -> np.ndarray:
    """The repeated ones among a set's first n-grams; sets that link have one in common.

    ``grams`` is sorted and ``repeated`` tells which of them may occur in other sets.
    """
    first = len(grams) - -(-percent * len(grams) // 100) + 1
    return grams[repeated][:max(0, first - int((~repeated).sum()))]


def sketched_below(text_bytes: int, percent: int) -> np.uint64:
    """The hash under which n-grams go into the sketch.

    They are two and a half times as many as a set's first n-grams, but no more
    than the sketch can tell apart: beyond that, each costs more than it finds.
    """
    words_in_all = max(1, text_bytes // 6)
    share = min(1.0, 2.5 * (100 - percent) / 100, (1 << CELLS_LOG2 - 1) / words_in_all)
    return np.uint64(min(int(share * 2.0 ** 64), (1 << 64) - 1))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, hashed bits that each n-gram flips: they differ in no more bits than the sets in n-grams."""
    out = np.zeros((len(sets), BITMAP_WORDS * 64), dtype=np.uint8)
    for row, grams in zip(out, sets):
        row[:] = np.bincount((grams >> np.uint64(20) & np.uint64(BITMAP_WORDS * 64 - 1)).astype(np.int64),
                             minlength=BITMAP_WORDS * 64) & 1
    return np.packbits(out, axis=1).view(np.uint64)


def linked(sizes: np.ndarray, bits: np.ndarray, side: np.ndarray, percent: int,
           sets: list[np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """A spanning tree of each component among sets, as pairs of their numbers.

    ``side`` is 0 or 1 for sets of two different blocks, whose own pairs are
    searched elsewhere, and 2 for all sets of one block.  Without ``sets``,
    two sets count as linked if their bitmaps don't rule it out.
    """
    left = np.ones(len(sizes), dtype=bool)
    for seed in range(len(sizes)):
        if not left[seed]:
            continue
        left[seed] = False
        reached = [seed]
        while reached:
            a = reached.pop()
            others = np.flatnonzero(left & ((side != side[a]) | (side == 2)))
            both = sizes[others] + sizes[a]
            apart = np.bitwise_count(bits[others] ^ bits[a]).sum(axis=1)
            most = (both - apart) // 2
            near = others[100 * most >= percent * (both - most)]
            if sets is None:
                left[near] = False
                reached += near.tolist()
                yield from ((a, b) for b in near.tolist())
                continue
            for b in near.tolist():
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    left[b] = False
                    reached.append(b)
                    yield a, b


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of equal ``key`` together, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def _named(nodes: np.ndarray, pairs: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Pairs of numbers as pairs of nodes."""
    pairs = np.array(list(pairs), dtype=np.int64).reshape(-1, 2)
    if len(pairs):
        yield pa.RecordBatch.from_pydict({"a": pa.array(nodes[pairs[:, 0]]), "b": pa.array(nodes[pairs[:, 1]])})


def _families(sets: DataFrame, scratch: Materialized) -> DataFrame:
    """``(node, family)`` for the sets that share a first n-gram with another set."""
    shared = sets.select("node", F.explode("first").alias("gram"))
    heads = scratch.write(shared.groupBy("gram").agg(F.min("node").alias("head"), F.max("node").alias("tail"))
                          .where("head <> tail").select("gram", "head"))
    pairs = shared.join(heads, "gram").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    return connected_nodes(pairs).select("node", F.col("component").alias("family"))


def _block_pairs(sets: DataFrame, families: DataFrame, scratch: Materialized, percent: int) -> DataFrame:
    """Every set once for each pair of blocks that it has to be searched in."""
    # A little wider than the ratio of sizes that can still link.
    step = math.log(100 / percent + 1e-6)
    totals = scratch.write(families.groupBy("family").agg(F.count("*").alias("total")))
    band = F.when(F.col("total") > BLOCK_SETS, F.floor(F.log("n_grams") / step)).otherwise(-1)
    chosen = scratch.write(
        sets.groupBy("node").agg(F.min("place").alias("place"), F.min("n_grams").alias("n_grams"))
        .join(families, "node").join(totals, "family")
        .select("place", "node", "family", band.alias("band")))
    sizes = chosen.groupBy("family", "band").count().select(
        "family", "band", "count", F.ceil(F.col("count") / BLOCK_SETS).alias("blocks"))
    blocks = scratch.write(sizes.select("family", "band", "count", "blocks", F.explode(F.sequence(
        F.lit(0), F.col("blocks") - 1)).alias("block")))
    other = blocks.select("family", F.col("band").alias("band2"), F.col("block").alias("block2"))
    # Both directions: the block is the first or the second of the pair.
    pairs = (blocks.join(other, "family")
             .where("abs(band2 - band) <= 1 and not (band = band2 and block = block2 and count = 1)"))
    low, high = F.struct("band", "block"), F.struct("band2", "block2")
    pairs = pairs.select("family", "band", "block", "blocks", F.when(low == high, 2).when(low < high, 0).otherwise(1)
                         .alias("side"), F.xxhash64("family", F.least(low, high.cast(
                             "struct<band:bigint,block:bigint>")), F.greatest(low, high.cast(
                                 "struct<band:bigint,block:bigint>"))).alias("pair"))
    placed = chosen.join(sizes.select("family", "band", "blocks"), ["family", "band"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks"))
    return scratch.write(placed.join(pairs.drop("blocks"), ["family", "band", "block"])
                         .select("place", "node", "pair", "side"))


def _text_keys(text_col: str) -> list[Column]:
    """Two hashes that stand for a text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.xxhash64(text).alias("text_key"), F.hash(text).alias("text_check")]


def _components(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int, scratch: Materialized) -> DataFrame:
    """``id``, the text's keys, ``n_grams`` and ``component`` of every row; those without words share a component."""
    rough = Materialized(docs.sparkSession, "near-families", keep=16)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(id_col, text).alias("place"), F.col(id_col).alias("id"), text.alias("text"),
                        *_text_keys(text_col))

    below = sketched_below(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, percent)

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, bounds in slices(batch.column("text")):
            grams = np.concatenate(gram_sets(data, bounds, n))
            yield grams[grams < below]

    repeated = docs.sparkSession.sparkContext.broadcast(repeated_keys(texts.select("text"), keys))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column("text")):
                sets = gram_sets(data, bounds, n)
                first = [first_shared(s, (s >= below) | repeated.value.repeated(s), percent) for s in sets]
                nodes = mix64(np.array([mix64(s).sum(dtype=np.uint64) for s in sets], np.uint64))
                yield pa.RecordBatch.from_pydict({
                    **{c: batch.column(c).slice(row, len(sets)) for c in ("place", "id", "text_key", "text_check")},
                    "node": pa.array(nodes.view(np.int64)),
                    "n_grams": pa.array([len(s) for s in sets], pa.int64()),
                    "bits": pa.array([b.tobytes() for b in bitmaps(sets)], pa.binary()),
                    "first": _lists(first)})

    id_type = docs.schema[id_col].dataType.simpleString()
    sets = scratch.write(texts.mapInArrow(describe, (
        f"place long, id {id_type}, text_key long, text_check int, node long, n_grams long, bits binary, "
        "first array<long>")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "pair"):
            nodes = np.asarray(table.column("node"))
            new = np.r_[True, nodes[1:] != nodes[:-1]]  # repeated rows have one place
            table = table.filter(pa.array(new))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)
            yield from _named(nodes[new], linked(
                np.asarray(table.column("n_grams")), bits, np.asarray(table.column("side")), percent))

    tiles = _block_pairs(sets, _families(sets, rough), rough, percent)
    near = rough.write(sets.select("place", "n_grams", "bits").join(tiles, "place").repartition("pair")
                       .sortWithinPartitions("pair", "node").mapInArrow(compare, "a long, b long"))
    families = scratch.write(connected_nodes(near).select("node", F.col("component").alias("family")))
    rough.close()
    pairs = _block_pairs(sets, families, scratch, percent)
    wanted = docs.sparkSession.sparkContext.broadcast(repeated_keys(
        pairs.select("place"), lambda batch: [members(batch.column(0))], cells_log2=26))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place")
            batch = batch.filter(pa.array(wanted.value.repeated(np.asarray(place).view(np.uint64))))
            for row, data, bounds in slices(batch.column("text")):
                sets = gram_sets(data, bounds, n)
                yield pa.RecordBatch.from_pydict({
                    "place": batch.column("place").slice(row, len(sets)), "grams": _lists(sets)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "pair"):
            nodes = np.asarray(table.column("node"))
            new = np.r_[True, nodes[1:] != nodes[:-1]]  # repeated rows have one place
            table, nodes = table.filter(pa.array(new)), nodes[new]
            grams = table.column("grams").combine_chunks()
            flat, ends = np.asarray(grams.flatten()).view(np.uint64), np.asarray(grams.offsets)
            ends = ends - ends[0]
            own = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield from _named(nodes, linked(
                np.diff(ends), bitmaps(own), np.asarray(table.column("side")), percent, own))

    links = (texts.select("place", "text").mapInArrow(fetch, "place long, grams array<long>").join(pairs, "place")
             .repartition("pair").sortWithinPartitions("pair", "node").mapInArrow(search, "a long, b long"))
    components = scratch.write(connected_nodes(scratch.write(links)))

    return sets.select("id", "text_key", "text_check", "n_grams", "node").join(components, "node", "left").select(
        "id", "text_key", "text_check", "n_grams", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    percent: int = 80) -> DataFrame:
    """``docs`` with ``n_grams`` (set size) and ``group_id``, the least id of its group.

    Input columns of these two names are replaced.
    """
    scratch = Materialized(docs.sparkSession, "near-duplicates", keep=16)
    docs = docs.drop("n_grams", "group_id")
    named = _components(docs, id_col, text_col, n, percent, scratch)
    least = scratch.write(named.where("n_grams > 0").groupBy("component").agg(F.min("id").alias("group_id")))
    by_text = scratch.write(named.groupBy("text_key", "text_check").agg(
        F.first("n_grams").alias("n_grams"), F.first("component").alias("component"))
        .join(least, "component", "left").drop("component"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *_text_keys(text_col))
    return keyed.join(by_text, ["text_key", "text_check"]).select(
        "row.*", "n_grams", F.when(F.col("n_grams") > 0, F.col("group_id")).otherwise(F.col(f"row.`{id_col}`"))
        .alias("group_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                percent: int = 80) -> DataFrame:
    """One row of each group: the one of least id, or any if the group has no ids.

    Groups are told apart by their texts, so an id that stands for two unrelated
    texts keeps both.  Rows without words link with nothing and stay; only
    repeats of such a whole row are left out.
    """
    scratch = Materialized(docs.sparkSession, "one-of-each", keep=16)
    named = _components(docs, id_col, text_col, n, percent, scratch)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key", "text_check")
    chosen = scratch.write(named.where("n_grams > 0").groupBy("component").agg(F.min(order).alias("least"))
                           .select("component", "least.*"))
    # Most texts are alone in their group; their rows stay where they are.
    crowded = named.join(scratch.write(named.groupBy("component").count().where("count > 1").select("component")),
                         "component", "left_semi")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_keys(
        crowded.select("text_key"), lambda batch: [members(batch.column(0))], cells_log2=26))

    @F.arrow_udf("boolean")
    def in_company(keys: pa.Array) -> pa.Array:
        return pa.array(shared.value.repeated(np.asarray(keys).view(np.uint64)))

    has_words = F.coalesce(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    company = in_company(_text_keys(text_col)[0])
    alone = docs.where(has_words & ~company)
    keyed = docs.where(company).select(F.struct(*docs.columns).alias("row"), *_text_keys(text_col))
    # What is left of a group has one id and text; the greatest row has values where others have nulls.
    kept = (keyed.join(chosen, ["text_key", "text_check"]).where(F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")))
            .groupBy("component").agg(F.max("row").alias("row")).select("row.*"))
    return kept.unionByName(alone).unionByName(docs.where(~has_words).distinct())


def shingle_groups(spark, base_dir: str) -> DataFrame:
    """Per document, its number of 3-word shingles and its group at a Jaccard similarity of 0.9."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, n=3, percent=90).select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.col("group_id").alias("component_id"))
