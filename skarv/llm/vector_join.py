"""All pairs of embeddings above a cosine similarity, by an epsilon grid order join.

On unit vectors a cosine of ``c`` is a distance of ``sqrt(2 - 2c)``, the join's
epsilon.  Vectors are sorted by their grid cells of that width along the
leading principal dimensions and cut into a sequence of blocks.  Intervals of
the sequence are joined recursively: two intervals whose bounding boxes lie
further apart than epsilon can't hold a link and are skipped, others are cut
into ``FAN_OUT`` parts each.  Pairs of blocks that are left are compared with a
matrix product in double precision.  They are dealt into square tiles, so that a
block travels once per tile of its row and not once per pair.

Equal vectors are joined once and counted by their number.  A tile returns a
count per vector and spanning trees, never its links.  Embeddings
without structure along their leading dimensions leave little to skip, and the
join then compares nearly all blocks.

Defined results: vectors that are null or zero, or hold a null or non-finite
component, link with nothing; vectors of different lengths don't link, and each
length is joined by itself; rows without an id take part but name no component;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skarv.graph.components import connected_nodes
from skarv.llm.vectors import matrix, sample, unit, usable
from skarv.session import Materialized

BLOCK_VECTORS = 2048
FAN_OUT = 8
GRID_DIMENSIONS = 8
FIT_VECTORS = 4096
TILE_BLOCKS = 4
#: Long vectors get smaller tiles: a side holds at most this much, or one block.
TILE_BYTES = 1 << 24

_LINKS = "node long, links long, other long"


def _trees(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of edges that connect whatever ``links`` connects."""
    rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    own = links[np.ix_(rows, columns)]
    label, far = np.arange(len(rows)), len(rows)
    while len(rows):
        across = np.where(own, label[:, None], far).min(axis=0)
        new = np.where(own, across[None, :], far).min(axis=1)
        if (new == label).all():
            break
        label = new
    if not len(rows):
        return rows, columns
    # Each column hangs on its label's row, each row on some column of its own.
    return (np.r_[rows[across], rows], np.r_[columns, columns[own.argmax(axis=1)]])


def _near(blocks: DataFrame, count: int, epsilon: float, scratch: Materialized) -> DataFrame:
    """Pairs of block numbers ``a <= b`` whose boxes are at most epsilon apart."""
    sides = [f"{side}{d}" for d in range(GRID_DIMENSIONS) for side in ("low", "high")]
    levels = [blocks.select("block", *sides)]
    while count > 1:
        count = -(-count // FAN_OUT)
        levels.append(levels[-1].groupBy(F.expr(f"block div {FAN_OUT}").alias("block")).agg(
            *((F.min if c.startswith("low") else F.max)(c).alias(c) for c in sides)))
    pairs = levels[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels[:-1]):
        one = level.select(F.col("block").alias("a2"), *(F.col(c).alias(f"a_{c}") for c in sides))
        two = level.select(F.col("block").alias("b2"), *(F.col(c).alias(f"b_{c}") for c in sides))
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_low{d}") - F.col(f"b_high{d}"), F.col(f"b_low{d}") - F.col(f"a_high{d}"))
                for d in range(GRID_DIMENSIONS)]
        apart = reduce(lambda x, y: x + y, [g * g for g in gaps])
        pairs = scratch.write(
            pairs.join(one, F.expr(f"a2 div {FAN_OUT}") == F.col("a")).join(two, F.expr(f"b2 div {FAN_OUT}") == F.col("b"))
            .where((F.col("a2") <= F.col("b2")) & (apart <= epsilon ** 2 + 1e-9))
            .select(F.col("a2").alias("a"), F.col("b2").alias("b")))
    return pairs


def _links(alike: DataFrame, count: int, length: int, cosine: float, scratch: Materialized) -> DataFrame:
    """Links per vector, and edges that connect what the links connect, among ``count`` different vectors of one length."""
    some = sample(alike, "vector", FIT_VECTORS)
    epsilon = float(np.sqrt(2 - 2 * cosine))
    # Any directions give right bounds; the principal ones of a sample cut best.
    basis = np.linalg.svd(some - some.mean(axis=0), full_matrices=False)[2][:GRID_DIMENSIONS].T

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        at = np.floor(unit(matrix(column)) @ basis / epsilon).astype(np.int32)
        ends = np.arange(len(at) + 1, dtype=np.int32) * at.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(at.ravel()))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def flush(table: pa.Table) -> pa.RecordBatch:
            own = unit(matrix(table.column("vector")))
            at = np.zeros((len(own), GRID_DIMENSIONS))
            at[:, : basis.shape[1]] = own @ basis
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()),
                "nodes": pa.array([np.asarray(table.column("node")).tobytes()], pa.binary()),
                "copies": pa.array([np.asarray(table.column("copies")).tobytes()], pa.binary()),
                "units": pa.array([own.tobytes()], pa.binary()),
                **{f"{side}{d}": pa.array([float(find(at[:, d]))]) for d in range(GRID_DIMENSIONS)
                   for side, find in (("low", np.min), ("high", np.max))}})

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                held.append(batch.slice(start, BLOCK_VECTORS))
                size += held[-1].num_rows
                if size >= BLOCK_VECTORS:
                    table = pa.Table.from_batches(held)
                    yield flush(table.slice(0, BLOCK_VECTORS))
                    number, size = number + 1, size - BLOCK_VECTORS
                    held = table.slice(BLOCK_VECTORS).to_batches()
        if size:
            yield flush(pa.Table.from_batches(held))

    def compare(pairs: pa.Table, held: pa.Table) -> pa.Table:
        blocks = {number: [np.frombuffer(held.column(c)[row].as_buffer(), kind) for c, kind in (
            ("nodes", np.int64), ("copies", np.int64), ("units", np.float64))]
            for row, number in enumerate(held.column("block").to_pylist())}
        totals = {number: np.zeros(len(b[0]), np.int64) for number, b in blocks.items()}
        trees = []
        for one, two in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
            a, b = blocks[one], blocks[two]
            links = a[2].reshape(len(a[0]), -1) @ b[2].reshape(len(b[0]), -1).T >= cosine
            if one == two:
                np.fill_diagonal(links, False)
            else:
                totals[two] += a[1] @ links
            totals[one] += links @ b[1]
            rows, columns = _trees(links)
            trees.append((a[0][rows], b[0][columns]))
        node = np.concatenate([blocks[n][0][t > 0] for n, t in totals.items()] + [t[0] for t in trees])
        total = np.concatenate([t[t > 0] for t in totals.values()])
        edges = len(node) - len(total)
        other = np.concatenate([np.zeros(len(total), np.int64)] + [t[1] for t in trees])
        return pa.table({"node": pa.array(node), "links": pa.array(np.r_[total, np.zeros(edges, np.int64)]),
                         "other": pa.array(other, mask=np.arange(len(node)) < len(total))})

    sides = ", ".join(f"low{d} double, high{d} double" for d in range(GRID_DIMENSIONS))
    blocks = scratch.write(
        alike.withColumn("cells", cells("vector")).repartitionByRange(-(-count // (4 * BLOCK_VECTORS)), "cells", "node")
        .sortWithinPartitions("cells", "node").drop("cells").mapInArrow(
            block, f"block long, nodes binary, copies binary, units binary, {sides}"))
    # Blocks are numbered through; one number per partition reaches the driver.
    sizes = sorted((r[0], r[1]) for r in blocks.groupBy(F.expr("block >> 32")).count().collect())
    starts = alike.sparkSession.createDataFrame(
        [(part, sum(n for _, n in sizes[:i])) for i, (part, _) in enumerate(sizes)], "part long, start long")
    blocks = scratch.write(blocks.join(starts, F.expr("block >> 32") == F.col("part")).withColumn(
        "block", F.col("start") + F.expr("block & 4294967295")).drop("part", "start"))
    side = max(1, min(TILE_BLOCKS, TILE_BYTES // (8 * length * BLOCK_VECTORS)))
    pairs = _near(blocks, sum(n for _, n in sizes), epsilon, scratch).select(
        "a", "b", F.expr(f"a div {side}").alias("row"), F.expr(f"b div {side}").alias("column"))
    tiles = pairs.select("row", "column", F.explode(F.array("a", "b")).alias("block")).distinct().join(
        blocks.select("block", "nodes", "copies", "units"), "block").withColumnsRenamed({"row": "down", "column": "across"})
    return scratch.write(pairs.groupBy("row", "column").cogroup(tiles.groupBy("down", "across")).applyInArrow(
        compare, _LINKS))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.95) -> DataFrame:
    """One row per input row: its id, ``n_links``, ``component_id`` and ``kept``."""
    spark = vectors.sparkSession
    scratch = Materialized(spark, "vector-join", keep=1 << 30)
    keys = [F.xxhash64("vector").alias("node"), F.hash("vector").alias("check")]
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    distinct = scratch.write(rows.where(usable(F.col("vector"))).select("vector", *keys).groupBy("node", "check").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies")).withColumn("length", F.size("vector")))
    found = spark.createDataFrame([], _LINKS)
    for length, count in sorted(distinct.groupBy("length").count().collect()):
        if count > 1:
            alike = distinct.where(F.col("length") == length).drop("length")
            found = found.unionByName(_links(alike, count, length, cosine, scratch))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_nodes(found.where("other is not null").select(
        F.col("node").alias("a"), F.col("other").alias("b")))
    known = scratch.write(distinct.select("node", "check", "copies").join(links, "node", "left")
                          .join(components, "node", "left").select(
        "node", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")))
    placed = scratch.write(rows.select("id", F.when(usable(F.col("vector")), F.xxhash64("vector")).alias("node"),
                                       F.hash("vector").alias("check"))
                           .join(known, ["node", "check"], "left").select("id", "n_links", "component"))
    least = scratch.write(placed.where("component is not null").groupBy("component").agg(F.min("id").alias("least")))
    component = F.coalesce("least", "id")
    return placed.join(least, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_duplicates(spark, base_dir: str) -> DataFrame:
    """Per embedding, its near duplicates at a cosine of 0.95 and whether it is kept."""
    return similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
