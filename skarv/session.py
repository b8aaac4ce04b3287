"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import atexit
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen lines, seen review ids) grows with the feed; RocksDB
    # keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "skarv", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps calendar days of timestamps stable across
    machines; adaptive execution coalesces small shuffle partitions and
    splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; a session without it cannot
    cut lineage safely, so this raises instead of guessing a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "skarv", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that start within pass so many rows at once to Python; long rows would else take much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Materialized:
    """Intermediate tables written to the shared folder, removed when superseded.

    ``write(df)`` runs the plan once, stores its rows as Parquet under the
    shared checkpoint folder and returns a DataFrame reading them back: the
    lineage is cut, a lost executor costs only a re-read, and later passes
    scan columnar files instead of recomputing the plan.  Each owner keeps
    at most ``keep`` of its tables and deletes older ones, which it made
    itself in this run; ``close()`` deletes the rest.  Tables that a lazily
    returned result still reads are deleted by ``release_scratch()``, which
    also runs when the application ends.
    """

    open: list[Materialized] = []

    def __init__(self, spark: SparkSession, purpose: str, keep: int = 2):
        self.spark = spark
        # Kept here, so that tables can be deleted after the session was stopped.
        self.hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self.root = scratch_path(spark, purpose)
        self.keep = keep
        self.written = 0
        self.paths: list[str] = []
        Materialized.open.append(self)

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.written:05d}"
        self.written += 1
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        while len(self.paths) > self.keep:
            _delete(*self.hadoop, self.paths.pop(0))
        return self.spark.read.parquet(path)

    def close(self) -> None:
        while self.paths:
            _delete(*self.hadoop, self.paths.pop(0))


class BucketedTables(Materialized):
    """Intermediate tables stored by key, so that joins and groupings on it don't move them.

    They have as many buckets as shuffles have partitions, one file each.  Spark only keeps
    track of buckets for tables of its catalog, so each has a name there until it is deleted.
    """

    def write(self, df: DataFrame, keys: list[str]) -> DataFrame:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path, name = f"{self.root}/{self.written:05d}", f"skarv_{uuid.uuid4().hex}"
        self.written += 1
        (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
         .option("path", path).format("parquet").saveAsTable(name))
        self.paths.append(path)
        self.names = [*getattr(self, "names", []), name]
        while len(self.paths) > self.keep:
            self._drop()
        return self.spark.table(name)

    def _drop(self) -> None:
        name = self.names.pop(0)
        if self.spark.sparkContext._jsc is not None:
            self.spark.sql(f"drop table if exists {name}")
        _delete(*self.hadoop, self.paths.pop(0))

    def close(self) -> None:
        while self.paths:
            self._drop()


def release_scratch(kept: int = 0) -> None:
    """Delete the intermediate tables that this process has made so far, but for the first ``kept`` sets.

    Call it once the results of earlier jobs have been written or collected.  A job that only
    cleans up behind itself keeps the ``len(Materialized.open)`` sets that it found.
    """
    while len(Materialized.open) > kept:
        Materialized.open.pop().close()


atexit.register(release_scratch)


def _delete(jvm, configuration, path: str) -> None:
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(configuration).delete(hpath, True)
