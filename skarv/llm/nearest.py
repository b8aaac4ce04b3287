"""Approximate nearest neighbours through learned partitions.

A bounded sample of vectors is linked to its nearest neighbours, and that graph
is halved again and again along its slowest-mixing direction, at the median, so
that the parts are equal in size and cut few links.  A softmax classifier
learns the parts from the vectors.  Every row is indexed under its most
probable part; a query is sent to its several most probable parts, where all
rows are ranked by exact cosine in double precision.

How many parts a query needs is measured on the sample: enough to find
``RECALL`` of its exact neighbours there.  Vectors without clusters need most
of the parts.

Defined results: vectors that are null or zero, or hold a null or non-finite
component, or differ in length from most, take no part, as queries or as
neighbours; rows without an id aren't searched for; equal scores go to the
smaller id.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skarv.llm.vectors import matrix, same_length, sample, unit, usable
from skarv.session import Materialized

FIT_VECTORS = 2048
PARTS_LOG2 = 4
LINKS = 10
RECALL = 0.97
BLOCK_ROWS = 4096


def halve(graph: np.ndarray, depth: int) -> np.ndarray:
    """Parts of equal size, numbered from 0, by ``depth`` halvings of a neighbour graph."""
    part = np.zeros(len(graph), dtype=np.int64)
    for _ in range(depth):
        for number in range(part.max() + 1):
            own = np.flatnonzero(part == number)
            links = graph[np.ix_(own, own)] + 1e-6
            root = np.sqrt(links.sum(axis=1))
            spread = links / root[:, None] / root[None, :]
            slow = np.cos(np.arange(len(own)) * 2.4)
            for _ in range(100):
                slow = slow - root * (root @ slow) / (root @ root)
                slow = slow + spread @ slow
                slow /= np.linalg.norm(slow)
            side = np.zeros(len(own), dtype=np.int64)
            side[np.argsort(slow / root, kind="stable")[len(own) // 2:]] = 1
            part[own] = 2 * number + side + (1 << 20)
        part -= 1 << 20
    return part


class Router:
    """A softmax classifier from vectors to parts."""

    def __init__(self, vectors: np.ndarray, parts: np.ndarray, count: int):
        self.weights = np.zeros((vectors.shape[1] + 1, count))
        inputs, wanted = self._inputs(vectors), np.eye(count)[parts]
        speed = np.zeros_like(self.weights)
        for _ in range(400):
            speed = 0.9 * speed + inputs.T @ (wanted - self._odds(inputs)) / len(inputs)
            self.weights += 2.0 * speed

    @staticmethod
    def _inputs(vectors: np.ndarray) -> np.ndarray:
        return np.c_[vectors * np.sqrt(vectors.shape[1]), np.ones(len(vectors))]

    def _odds(self, inputs: np.ndarray) -> np.ndarray:
        raw = inputs @ self.weights
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-self._inputs(vectors) @ self.weights, axis=1, kind="stable")


def fit(vectors: np.ndarray, k: int) -> tuple[Router, int]:
    """The router, and the number of parts that each query is sent to."""
    depth = min(PARTS_LOG2, max(0, int(np.log2(max(1, len(vectors) / 32)))))
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    first = np.argsort(-near, axis=1)[:, : max(k, LINKS)]
    graph = np.zeros_like(near)
    np.put_along_axis(graph, first[:, :LINKS], 1, axis=1)
    graph = np.maximum(graph, graph.T)
    router = Router(vectors, halve(graph, depth), 1 << depth)
    order = router.parts(vectors)
    rank = np.argsort(order, axis=1)
    needed = rank[np.arange(len(vectors))[:, None], order[first[:, :k], 0]]
    return router, int(np.quantile(needed, RECALL, method="higher")) + 1 if len(vectors) > 1 else 1


def _top(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> pa.Table:
    """The best ``k`` of these rows for each query."""
    ids, vectors = rows
    found = []
    for start in range(0, len(queries[0]), 256):
        name, own = queries[0][start: start + 256], queries[1][start: start + 256]
        near = own @ vectors.T
        near[name[:, None] == ids[None, :]] = -2
        cut = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -1.5)
        q, r = np.nonzero((near >= cut[:, None] - 1e-12) & (near > -1.5))
        # Summed the same way for each pair, equal vectors get equal scores.
        score = np.clip((own[q] * vectors[r]).sum(axis=1), -1, 1)
        order = np.lexsort((ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < k
        found.append(pa.table({"query_id": name[q[keep]], "vec_id": ids[r[keep]], "score": score[keep]}))
    return pa.concat_tables(found)


def search(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
           k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest rows.

    Rows with the same id and vector count once.
    """
    spark = vectors.sparkSession
    scratch = Materialized(spark, "nearest", keep=1 << 30)
    rows = same_length(vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()), vector_col).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    # Copies share a hash, so a large group of them could fill the sample.
    some = sample(rows.select("vector").distinct(), "vector", FIT_VECTORS)
    schema = "query_id long, vec_id long, score double"
    if not len(some):
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    router, probes = fit(some, k)

    @F.arrow_udf("array<int>")
    def parts(column: pa.Array) -> pa.Array:
        order = router.parts(unit(matrix(column)))[:, :probes].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]),
                                        pa.array(order.ravel()))

    routed = scratch.write(rows.distinct().withColumn("parts", parts("vector")))
    # Of equal vectors only the smallest ids can be among the nearest k, besides the query's own.
    same = Window.partitionBy(F.xxhash64("vector"), F.hash("vector")).orderBy("id")
    indexed = scratch.write(routed.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                            .select("id", "vector", F.col("parts")[0].alias("part")))
    asked = routed.where("asks").select("id", "vector", F.explode("parts").alias("part"))

    # Large parts are cut into blocks, of rows and of queries; each pair of blocks is one group.
    sizes = {r["part"]: r["count"] for r in indexed.groupBy("part").count().collect()}
    asks = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}
    blocks = {p: (-(-n // BLOCK_ROWS), -(-asks.get(p, 0) // BLOCK_ROWS)) for p, n in sizes.items()}
    lookup = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x))
                            for item in blocks.items() for x in item])[F.col("part")]
    salt = F.xxhash64("id")
    left = asked.where(lookup.isNotNull()).select("id", "vector", "part", F.pmod(salt, lookup[1]).alias("asking"), F.explode(
        F.sequence(F.lit(0), lookup[0] - 1)).alias("held"))
    right = indexed.where(lookup[1] > 0).select("id", "vector", "part", F.pmod(salt, lookup[0]).alias("held"), F.explode(
        F.sequence(F.lit(0), lookup[1] - 1)).alias("asking"))

    def rank(queries: pa.Table, held: pa.Table) -> pa.Table:
        if not queries.num_rows or not held.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return _top(*((np.asarray(t.column("id")), unit(matrix(t.column("vector")))) for t in (queries, held)), k)

    key = ["part", F.col("asking").cast("long"), F.col("held").cast("long")]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(rank, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return search(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
