"""The line formats learning and graph inputs arrive in, read and written as text.

Fields are fixed by position and never inferred:

* points: ``id,x1,...,xd``
* labelled points: ``y<TAB>x1,...,xd``
* vertex lists: ``id``; edge lists: ``src<TAB>dst``

Numbers that do not parse become null, so the vector checks of the jobs
(``point_vector_check``) report them instead of the read failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _doubles(parts: Column, start: int) -> Column:
    """Elements ``start``.. (1-based) of a split line as doubles."""
    rest = F.slice(parts, start, F.greatest(F.size(parts) - F.lit(start - 1), F.lit(0)))
    return F.transform(rest, lambda x: F.trim(x).try_cast("double"))


def read_points(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``point_id long, features array<double>`` from ``id,x1,...,xd`` lines."""
    lines = spark.read.text(paths).where(F.trim("value") != "")
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(F.trim(parts[0]).try_cast("long").alias("point_id"), _doubles(parts, 2).alias("features"))


def read_labeled(spark: SparkSession, paths: str | list[str], subset: str | None = None) -> DataFrame:
    """``point_id, label int, features array<double>`` from ``y<TAB>x1,...,xd`` lines.

    The line format carries no id; ``point_id`` is a hash of the file name
    and the line, so a recomputed task gives the same ids and identical
    lines of one file are copies with one id.  ``subset`` names the split
    (``train`` or ``test``) that the files hold.
    """
    lines = spark.read.text(paths).where(F.trim("value") != "")
    parts = F.split(F.col("value"), "\t", 2)
    label, rest = parts[0], F.try_element_at(parts, F.lit(2))
    out = lines.select(
        F.xxhash64(F.input_file_name(), F.col("value")).alias("point_id"),
        F.trim(label).try_cast("int").alias("label"),
        _doubles(F.split(rest, ",", -1), 1).alias("features"))
    return out.withColumn("subset", F.lit(subset)) if subset is not None else out


def read_vertex_list(spark: SparkSession, paths: str | list[str], worker: int | None = None) -> DataFrame:
    """``vertex_id, worker`` from files of one id per line."""
    lines = spark.read.text(paths).where(F.col("value") != "")
    return lines.select(F.col("value").alias("vertex_id"), F.lit(worker).cast("int").alias("worker"))


def read_edge_list(spark: SparkSession, paths: str | list[str], worker: int | None = None) -> DataFrame:
    """``src, dst, worker`` from ``src<TAB>dst`` lines; ids are kept as exact text."""
    lines = spark.read.text(paths).where(F.col("value") != "")
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(parts[0].alias("src"), F.try_element_at(parts, F.lit(2)).alias("dst"),
                        F.lit(worker).cast("int").alias("worker")).where(F.col("dst").isNotNull())


def _join_doubles(features: Column) -> Column:
    return F.array_join(F.transform(features, lambda x: x.cast("string")), ",")


def write_points(df: DataFrame, path: str) -> None:
    """Write ``id,x1,...,xd`` lines, replacing the folder's contents."""
    df.select(F.concat_ws(",", F.col("point_id").cast("string"), _join_doubles(F.col("features"))).alias("value")) \
        .write.mode("overwrite").text(path)


def write_labeled(df: DataFrame, path: str) -> None:
    """Write ``y<TAB>x1,...,xd`` lines, replacing the folder's contents."""
    df.select(F.concat_ws("\t", F.col("label").cast("string"), _join_doubles(F.col("features"))).alias("value")) \
        .write.mode("overwrite").text(path)


# Loading with a quarantine ---------------------------------------------------

def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line as ``line``; only a line feed ends one, so carriage returns stay visible."""
    return spark.read.text(paths, lineSep="\n").withColumnRenamed("value", "line")


def _numbers(parts: Column, dim: int, what: str) -> Column:
    """Why these fields aren't ``dim`` numbers, or null if they are."""
    return (F.when(F.size(parts) != dim, F.lit(f"not {dim} {what}"))
            .when(F.exists(parts, lambda x: x.try_cast("double").isNull()), F.lit("not a number")))


def parsed_points(lines: DataFrame, dim: int) -> DataFrame:
    """``line, reason, point_id, features`` of ``id,x1,...,xd`` lines; ``reason`` is null for a valid one."""
    parts = F.split("line", ",", -1)
    fields = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    key = parts[0].try_cast("long")
    return lines.select("line", F.when(key.isNull(), F.lit("no id")).otherwise(_numbers(fields, dim, "values")).alias("reason"),
                        key.alias("point_id"), F.transform(fields, lambda x: x.try_cast("double")).alias("features"))


def parsed_labeled(lines: DataFrame, dim: int) -> DataFrame:
    """``line, reason, label, features`` of ``y<TAB>x1,...,xd`` lines."""
    parts = F.split("line", "\t", 2)
    fields = F.split(F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")), ",", -1)
    label = parts[0].try_cast("int")
    return lines.select("line", F.when(~F.coalesce(label.isin(0, 1), F.lit(False)), F.lit("label isn't 0 or 1"))
                        .otherwise(_numbers(fields, dim, "values")).alias("reason"),
                        label.alias("label"), F.transform(fields, lambda x: x.try_cast("double")).alias("features"))


def parsed_vertices(lines: DataFrame) -> DataFrame:
    """``line, reason, id``: each line is an id, as exact text."""
    return lines.select("line", F.lit(None).cast("string").alias("reason"), F.col("line").alias("id"))


def parsed_edges(lines: DataFrame, vertices: DataFrame) -> DataFrame:
    """``line, reason, src, dst`` of ``src<TAB>dst`` lines; both ends have to be in ``vertices`` (``id``, distinct)."""
    parts = F.split("line", "\t", 2)
    ends = lines.select("line", parts[0].alias("src"), F.try_element_at(parts, F.lit(2)).alias("dst"))
    for end in ("src", "dst"):
        ends = ends.join(vertices.select(F.col("id").alias(end), F.lit(True).alias(f"{end}_known")), end, "left")
    reason = (F.when(F.col("dst").isNull(), F.lit("no tab"))
              .when(F.col("src_known").isNull() | F.col("dst_known").isNull(), F.lit("unlisted vertex")))
    return ends.select("line", reason.alias("reason"), "src", "dst")


def split_lines(parsed: DataFrame, table_dir: str, rejected_dir: str, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the valid lines as a typed table and the others, with the reason, as a quarantine; both as read again."""
    spark = parsed.sparkSession
    rows = parsed.where("reason is null").drop("line", "reason")
    (rows.distinct() if distinct else rows).write.parquet(table_dir)
    parsed.where("reason is not null").select("line", "reason").write.parquet(rejected_dir)
    return spark.read.parquet(table_dir), spark.read.parquet(rejected_dir)
