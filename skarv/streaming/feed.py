"""Streaming ingest, merge, counts, normalisation, deduplication and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from skarv.functions.dates import normalize_date_text, normalized_day
from skarv.functions.temperature import celsius
from skarv.operators.filters import filter_bbox
from skarv.sources.records import REVIEW_COLUMNS, typed_fields, with_line_fields
from skarv.sources.versioned import append_delta, compact, current_version, init_table, read_current, read_merged, write_version

FEED_SCHEMA = StructType([
    StructField("file_path", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("received_at", TimestampType(), True),
    StructField("line", StringType(), True),
])
LATE_DAYS = 30


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed line files as a stream; files are taken oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything landed so far, commit it, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed records, with file, line number and arrival time."""
    checked = with_line_fields(lines)
    return checked.where(F.col("reason").isNull()).select(
        "file_path", "line_no", "received_at", *typed_fields())


# Ingest --------------------------------------------------------------------

def ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append valid lines to ``out_dir/reviews`` and quarantine bad ones in ``out_dir/quarantine``.

    Each batch is written to folders named by its batch id, replacing them,
    so a batch replayed after a failure overwrites its own earlier output
    instead of adding rows twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = with_line_fields(batch)
        (checked.where(F.col("reason").isNull())
         .select("file_path", "line_no", "received_at", *typed_fields())
         .write.mode("overwrite").parquet(f"{out_dir}/reviews/batch_id={batch_id}"))
        (checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint")
    return read_batches(spark, f"{out_dir}/reviews")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


# Merge by review_id ----------------------------------------------------------

ORDER = "_newest"


def _with_order(parsed: DataFrame) -> DataFrame:
    return parsed.select(*REVIEW_COLUMNS, F.struct(F.lit(1).alias("from_feed"), "received_at", "file_path",
                                                   "line_no").alias(ORDER))


def newest_per_review(rows: DataFrame) -> DataFrame:
    """One row per review_id: the row with the greatest arrival order.

    Rows without an arrival order (taken from the starting table) lose to
    any feed line.  A ``max`` over a struct led by the order is combined
    map-side, so a review corrected many times is never gathered in one task.
    """
    values = [c for c in REVIEW_COLUMNS if c != "review_id"]
    best = F.max(F.struct(F.col(ORDER), *[F.col(c) for c in values])).alias("_best")
    return rows.groupBy("review_id").agg(best).select(
        "review_id", *[F.col(f"_best.{c}").alias(c) for c in values], F.col(f"_best.{ORDER}").alias(ORDER))


def merge_newest(current: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per review_id: the newest feed line wins over earlier lines and the target.

    The same lines merged twice give the same table.
    """
    return newest_per_review(current.select(*REVIEW_COLUMNS, ORDER).unionByName(_with_order(parsed)))


def upsert(spark: SparkSession, target: DataFrame, source: str, out_dir: str,
           max_files_per_trigger: int | None = None, compact_every: int = 10) -> DataFrame:
    """Merge arriving lines into a review table kept at ``out_dir/table``.

    The table starts as ``target``.  Each batch writes only the newest line
    per review_id among its own lines, as a delta named by the batch number;
    a replayed batch rewrites the same delta, so it changes nothing.  The
    work per batch is the size of the batch, not of the table.  Readers
    merge the current version with the newer deltas, newest line winning,
    and every ``compact_every`` batches the deltas are folded into a new
    version behind an atomic pointer switch.
    """
    table = f"{out_dir}/table"
    order_type = "struct<from_feed:int,received_at:timestamp,file_path:string,line_no:bigint>"
    start = target.dropDuplicates(["review_id"]).select(*REVIEW_COLUMNS, F.lit(None).cast(order_type).alias(ORDER))
    init_table(spark, start, table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_delta(spark, newest_per_review(_with_order(parsed_lines(batch))), table, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table, newest_per_review)

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint")
    merged, _ = read_merged(spark, table, newest_per_review)
    return merged.select(*REVIEW_COLUMNS)


# Running per-career counts -------------------------------------------------

def career_counts(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines, distinct reviews, rated lines and mean rating per career, kept current.

    Two stateful queries share the source: one sums lines and ratings per
    career, the other first drops repeated (career, review_id) pairs and
    then counts reviews per career.  Both keep their state in the
    checkpoint, so a restart continues the counts.
    """
    def complete_to(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            write_version(spark, batch, path)
        return write

    lines = parsed_lines(read_feed_stream(spark, source, max_files_per_trigger))
    sums = lines.groupBy("career").agg(F.count(F.lit(1)).alias("lines"), F.count("rating").alias("rated"),
                                       F.sum("rating").alias("rating_sum"))
    run_available(sums.writeStream.outputMode("complete").foreachBatch(complete_to(f"{out_dir}/sums")),
                  f"{out_dir}/checkpoint_sums")
    pairs = (parsed_lines(read_feed_stream(spark, source, max_files_per_trigger))
             .dropDuplicates(["career", "review_id"]).groupBy("career").agg(F.count(F.lit(1)).alias("reviews")))
    run_available(pairs.writeStream.outputMode("complete").foreachBatch(complete_to(f"{out_dir}/reviews")),
                  f"{out_dir}/checkpoint_reviews")
    if current_version(spark, f"{out_dir}/sums") is None:
        return spark.createDataFrame([], "career string, lines long, reviews long, rated long, mean_rating double")
    s = read_current(spark, f"{out_dir}/sums")
    r = read_current(spark, f"{out_dir}/reviews")
    return s.join(r, s["career"].eqNullSafe(r["career"]), "left").select(
        s["career"], "lines", F.coalesce("reviews", F.lit(0)).alias("reviews"), "rated",
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("mean_rating"))


# Stateless normalisation ---------------------------------------------------

def standardize(spark: SparkSession, source: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Box filter and date and temperature normalisation of every arriving line.

    No whole-table statistic is needed, so each batch is final on arrival;
    the Parquet sink's commit log makes every line appear exactly once.
    """
    lines = parsed_lines(read_feed_stream(spark, source, max_files_per_trigger))
    out = filter_bbox(lines).select(
        "file_path", "line_no", "review_id",
        normalize_date_text(F.col("review_date")).alias("review_date"),
        normalize_date_text(F.col("user_birthday")).alias("user_birthday"),
        celsius(F.col("temperature"), round_celsius=True).alias("temperature_c"), "rating")
    run_available(out.writeStream.format("parquet").option("path", f"{out_dir}/table"),
                  f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/table")


# First arrival of repeated lines -------------------------------------------

FIRST_SCHEMA = ("text string, _first struct<received_at:timestamp,file_path:string,line_no:bigint,"
                "review_id:string>, copies bigint")


def _first_per_text(rows: DataFrame) -> DataFrame:
    """Earliest (received_at, file_path, line_no) and total copies per text."""
    return rows.groupBy("text").agg(F.min("_first").alias("_first"), F.sum("copies").alias("copies"))


def first_arrivals(spark: SparkSession, source: str, out_dir: str,
                   max_files_per_trigger: int | None = None, compact_every: int = 10) -> DataFrame:
    """The first arrival of every distinct valid line text, with its number of copies.

    Text is compared after removing one trailing carriage return; first is
    earliest (received_at, file_path, line_no).  Each batch writes, per text
    it contains, its own first arrival and count as a delta named by the
    batch number, so a replay rewrites the same delta and nothing is counted
    twice.  Readers combine deltas with ``min`` and ``sum``, which needs no
    streaming state at all; deltas are folded into a new version every
    ``compact_every`` batches.
    """
    table = f"{out_dir}/table"
    init_table(spark, spark.createDataFrame([], FIRST_SCHEMA), table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = with_line_fields(batch)
        valid = checked.where(F.col("reason").isNull()).select(
            F.regexp_replace("line", "\r\\z", "").alias("text"),
            F.struct("received_at", "file_path", "line_no",
                     F.try_element_at("_fields", F.lit(1)).alias("review_id")).alias("_first"),
            F.lit(1).cast("long").alias("copies"))
        append_delta(spark, _first_per_text(valid), table, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table, _first_per_text)

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint")
    merged, _ = read_merged(spark, table, _first_per_text)
    return merged.select("_first.file_path", "_first.line_no", "_first.received_at", "_first.review_id",
                         "copies")


# Daily counts without late lines --------------------------------------------

def _sum_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("review_day").agg(F.sum("reviews").alias("reviews"))


def daily_reviews(spark: SparkSession, source: str, out_dir: str, late_days: int = LATE_DAYS, compact_every: int = 10,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews per review day, without lines received more than ``late_days`` after it.

    Lateness is judged by each line's own time of receipt, so the counts don't
    depend on how the lines fall into batches.  A batch writes its own counts
    only; readers add them up, and they are folded together now and then.
    """
    lines = parsed_lines(read_feed_stream(spark, source, max_files_per_trigger))
    timely = (lines.withColumn("review_day", normalized_day(F.col("review_date")))
              .where(F.datediff("received_at", "review_day") <= late_days))
    table = f"{out_dir}/table"
    init_table(spark, spark.createDataFrame([], "review_day date, reviews long"), table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("review_day").agg(F.count(F.lit(1)).alias("reviews"))
        append_delta(spark, counts, table, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table, _sum_per_day)

    run_available(timely.writeStream.foreachBatch(merge), f"{out_dir}/checkpoint")
    return read_merged(spark, table, _sum_per_day)[0]

