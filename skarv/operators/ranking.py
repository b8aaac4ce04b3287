"""Ordered scans within groups without putting a whole group in one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task; when one career, site or value holds a third of all rows that task
holds a third of the table.  These helpers range-partition on the group key
*and* the order, so a hot group is cut into contiguous chunks that are
numbered in parallel, and a small table of chunk totals supplies each
chunk's offset.  The result is exact and every task stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skarv.session import Materialized

CHUNK = "_chunk"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def default_chunks(df: DataFrame) -> int:
    """Number of range chunks: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the right copies are dropped."""
    right_renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                                   for c in right.columns])
    if not keys:
        raise ValueError("a join needs at least one key")
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right_renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(right_renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def range_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 chunks: int | None = None) -> DataFrame:
    """Range-partition by (keys, order) and tag each row with its chunk number.

    Chunks are contiguous in (keys, order), so a group's rows are spread over
    consecutive chunks in order.
    """
    n = chunks or default_chunks(df)
    return (df.repartitionByRange(n, *_cols(keys), *_cols(order))
            .withColumn(CHUNK, F.spark_partition_id()))


def group_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      weight: Column | str, out: str, chunks: int | None = None) -> DataFrame:
    """Inclusive running sum of ``weight`` within each group, in ``order``.

    Rows that tie on (keys, order) are summed in an arbitrary but fixed
    order; callers order by enough columns that tied rows are copies.
    """
    w_col = F.col(weight) if isinstance(weight, str) else weight
    ranged = range_chunks(df.withColumn("_w", w_col), keys, order, chunks)
    upto = (Window.partitionBy(*keys, CHUNK).orderBy(*_cols(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Chunk numbers come from sampled range boundaries, so they are fixed
    # once by writing the chunked rows to the shared folder; the totals and
    # the rows then read the same data, also after a lost executor.
    local = Materialized(df.sparkSession, "running-sum").write(
        ranged.withColumn("_local", F.sum("_w").over(upto)))
    totals = local.groupBy(*keys, CHUNK).agg(F.sum("_w").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, CHUNK,
                            F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    if keys:
        joined = null_safe_join(local, offsets, [*keys, CHUNK])
    else:
        joined = local.join(offsets, CHUNK)
    return (joined.withColumn(out, F.col("_local") + F.col("_off"))
            .drop("_w", "_local", "_off", "_tot", CHUNK))


def group_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     out: str, chunks: int | None = None) -> DataFrame:
    """Row number from 1 within each group in ``order``; hot groups are split."""
    return group_running_sum(df, keys, order, F.lit(1).cast("long"), out, chunks)


def exact_positions(n: int, probabilities: Sequence[float]) -> list[int]:
    """Zero-based positions ``floor(p * n)`` in exact arithmetic."""
    return [int(Fraction(str(p)) * n) for p in probabilities]


def value_at_positions(values: DataFrame, col: str, positions: Sequence[int],
                       chunks: int | None = None) -> list[float | None]:
    """The values at the given zero-based positions of ``col`` sorted ascending.

    Values are first counted per distinct value (map-side combined, so a
    value that fills a third of the table is one row), then the distinct
    values are ranked with range chunks.  Only the requested values reach
    the driver.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = group_running_sum(counts, [], [col], "_cnt", "_end", chunks)
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_cnt"))
    wanted = None
    for p in positions:
        cond = (F.col("_start") <= F.lit(p)) & (F.lit(p) < F.col("_end"))
        wanted = cond if wanted is None else wanted | cond
    if wanted is None:
        return []
    rows = ranked.where(wanted).select(col, "_start", "_end").collect()
    out: list[float | None] = []
    for p in positions:
        hit = [r[col] for r in rows if r["_start"] <= p < r["_end"]]
        out.append(hit[0] if hit else None)
    return out


def exact_quantiles(values: DataFrame, col: str, probabilities: Sequence[float],
                    chunks: int | None = None) -> tuple[int, list[float | None]]:
    """Count of present values and the values at positions ``floor(p * n)``.

    Exact, without interpolation: the value a sorted list holds at that
    zero-based position.  Values are null when there are none.
    """
    n = values.where(F.col(col).isNotNull()).count()
    if n == 0:
        return 0, [None for _ in probabilities]
    return n, value_at_positions(values, col, exact_positions(n, probabilities), chunks)
