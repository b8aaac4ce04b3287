"""Review records: the fixed 12-field layout, parsing landed lines, writing text.

Review files are pipe-separated, one record per line, with fields fixed by
position and ``?`` for a missing rating or income.  The layout is declared
here once and never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skarv.functions.numbers import is_decimal

# Field order of a review line, with the type each field is read as.
REVIEW_FIELDS = [
    ("review_id", StringType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("altitude", DoubleType()),
    ("review_date", StringType()),
    ("temperature", StringType()),
    ("rating", DoubleType()),
    ("user_id", StringType()),
    ("user_birthday", StringType()),
    ("nation", StringType()),
    ("career", StringType()),
    ("income", DoubleType()),
]
REVIEW_COLUMNS = [name for name, _ in REVIEW_FIELDS]
REVIEW_SCHEMA = StructType([StructField(n, t, True) for n, t in REVIEW_FIELDS])
MISSING = "?"
FEED_KEY = ["file_path", "line_no"]


def _field(fields: Column, index: int) -> Column:
    return F.try_element_at(fields, F.lit(index + 1))


def _number_or_missing(text: Column) -> Column:
    return is_decimal(text) | (text == F.lit(MISSING))


def with_line_fields(feed: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line) and ``reason`` (null for a valid line).

    One trailing carriage return is removed, then the line is split on ``|``
    keeping empty fields.  A line needs exactly 12 fields and a review id
    (``field_count``), decimal coordinates, and a rating and income that are
    decimal or ``?`` (``bad_number``).
    """
    body = F.regexp_replace(F.col(line), "\r\\z", "")
    fields = F.split(body, "\\|", -1)
    shaped = (F.size(fields) == 12) & (_field(fields, 0) != F.lit(""))
    numbers = (is_decimal(_field(fields, 1)) & is_decimal(_field(fields, 2))
               & is_decimal(_field(fields, 3)) & _number_or_missing(_field(fields, 6))
               & _number_or_missing(_field(fields, 11)))
    reason = (F.when(~shaped, F.lit("field_count"))
              .when(~numbers, F.lit("bad_number")))
    return feed.withColumn("_fields", fields).withColumn("reason", reason)


def typed_fields(fields: Column | None = None) -> list[Column]:
    """The 12 review columns from a split valid line; ``?`` becomes null."""
    fields = F.col("_fields") if fields is None else fields
    out = []
    for i, (name, dtype) in enumerate(REVIEW_FIELDS):
        raw = _field(fields, i)
        if isinstance(dtype, DoubleType):
            out.append(F.when(raw == F.lit(MISSING), F.lit(None).cast("double"))
                       .otherwise(raw.try_cast("double")).alias(name))
        else:
            out.append(raw.alias(name))
    return out


def parse_feed(feed: DataFrame) -> DataFrame:
    """Valid landed lines as typed review records with their file, line and arrival."""
    checked = with_line_fields(feed)
    return (checked.where(F.col("reason").isNull())
            .select("file_path", "line_no", "received_at", *typed_fields()))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Invalid landed lines, exactly as stored, with the reason they fail."""
    checked = with_line_fields(feed)
    return (checked.where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "line", "reason"))


def to_text_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One pipe-delimited line per row, ``?`` for nulls."""
    cols = columns or df.columns
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in cols])


def write_records(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write rows as pipe-delimited text files, replacing the folder's contents."""
    df.select(to_text_line(df, columns).alias("value")).write.mode("overwrite").text(path)


def read_records(spark: SparkSession, paths: str | list[str],
                 schema: StructType = REVIEW_SCHEMA) -> DataFrame:
    """Read pipe-delimited text with a fixed positional schema, ``?`` as null.

    Several paths are read as one table (a union of all their lines).  One
    trailing carriage return is removed; fields are taken by position and
    cast to the schema's types (a number that does not parse is null); an
    empty field stays an empty text, as written.
    """
    body = F.regexp_replace(F.col("value"), "\r\\z", "")
    fields = F.split(body, "\\|", -1)
    columns = []
    for i, field in enumerate(schema.fields):
        raw = _field(fields, i)
        value = raw if isinstance(field.dataType, StringType) else raw.try_cast(field.dataType)
        columns.append(F.when(raw == F.lit(MISSING), F.lit(None).cast(field.dataType))
                       .otherwise(value).alias(field.name))
    return spark.read.text(paths).select(*columns)
