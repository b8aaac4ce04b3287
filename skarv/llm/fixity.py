"""Fixity audit of archive replicas with Merkle trees.

Records are hashed, and the hashes are hashed again over the branches of a
tree: ranges of ``RANGE_BYTES`` of a file's offsets, spans of ``SPAN_BYTES``,
files, groups of files, and one root.  Branches are fixed ranges of offsets, so
a missing record changes its own branch alone.  Two replicas are compared from
the root down; only branches that differ are opened, and the records at their
ends are what is damaged.

A record is known by its file and offset, as an archive's index lists them.
Defined results: a null payload differs from an empty one; null files and
offsets are values like any other; repeated records are counted, so a record
that one replica holds twice is reported; two empty replicas agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skarv.session import Materialized

RANGE_BYTES = 1 << 16
SPAN_BYTES = 1 << 22
FILE_GROUPS = 4096
FILE_PAGES = 500

#: What names a branch, from the root down; the last one names a record.
PATH = ["file_group", "file_name", "span", "range", "at"]


def archive_records(pages: DataFrame) -> DataFrame:
    """Pages as the response records of numbered archive files: ``file``, ``offset``, ``url``, ``payload``.

    A file holds the pages of ``FILE_PAGES`` consecutive ids, in their order.
    """
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Length: "), F.coalesce(F.octet_length("html"), F.lit(0)).cast("string"),
                    F.lit("\r\n\r\n"))
    records = pages.select(F.floor(F.col("page_id") / FILE_PAGES).alias("file"), "page_id", "url",
                           F.concat(head, F.coalesce("html", F.lit("")), F.lit("\r\n\r\n")).alias("payload"))
    size = F.octet_length("payload").cast("long")
    before = Window.partitionBy("file").orderBy("page_id", "url").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", "url", "payload", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("offset"))


def hash_tree(records: DataFrame, scratch: Materialized) -> list[DataFrame]:
    """Tables of digests, the root first and the records last.

    ``records`` has ``replica``, ``file``, ``offset`` and ``payload``; each table
    has ``replica``, the part of ``PATH`` that names its branches, and ``digest``.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("file").cast("string")), F.lit("null"))
    at = F.coalesce(F.col("offset").cast("long"), F.lit(-1))
    payload = F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("null"))
    leaves = records.select(
        "replica", F.pmod(F.xxhash64(name), F.lit(FILE_GROUPS)).alias("file_group"), name.alias("file_name"),
        F.floor(at / SPAN_BYTES).alias("span"), F.floor(at / RANGE_BYTES).alias("range"), at.alias("at"),
        payload.alias("payload")).groupBy("replica", *PATH, "payload").count()
    part = F.concat_ws(" ", "payload", "count")
    levels = []
    for depth in range(len(PATH), -1, -1):
        hashed = F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list(part))), 256).alias("digest")
        leaves = scratch.write(leaves.groupBy("replica", *PATH[:depth]).agg(hashed))
        levels.insert(0, leaves)
        if depth:
            part = F.concat_ws(" ", F.col(PATH[depth - 1]).cast("string"), "digest")
    return levels


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``file``, ``offset``, both digests and the ``problem``.

    Both tables have ``file``, ``offset`` and ``payload``; other columns are ignored.
    """
    scratch = Materialized(first.sparkSession, "fixity", keep=1 << 30)
    both = [r.select(F.lit(n).alias("replica"), "file", "offset", "payload") for n, r in enumerate((first, second))]
    differing = None
    for depth, level in enumerate(hash_tree(both[0].unionByName(both[1]), scratch)):
        if differing is not None and depth > 1:
            level = level.join(differing.select(PATH[: depth - 1]), PATH[: depth - 1], "left_semi")
        elif differing is not None and differing.isEmpty():
            level = level.limit(0)  # equal roots: nothing to open
        sides = [F.max(F.when(F.col("replica") == n, F.col("digest"))).alias(c) for n, c in enumerate(("first", "second"))]
        differing = level.groupBy(*PATH[:depth]).agg(*sides).where("not (first <=> second)")
    return differing.select(
        F.when(F.col("file_name") != "null", F.expr("substr(file_name, 2)")).alias("file"),
        F.when(F.col("at") >= 0, F.col("at")).alias("offset"), "first", "second",
        F.when(F.col("second").isNull(), "missing").when(F.col("first").isNull(), "added").otherwise("changed")
        .alias("problem"))
