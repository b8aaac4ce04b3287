"""Review preparation jobs: validation, normalisation, sampling, bounds and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skarv.functions.dates import normalize_date_text, normalized_day
from skarv.functions.geo import inside_box
from skarv.functions.temperature import celsius
from skarv.operators.filters import filter_bbox, trim_outliers
from skarv.operators.ranking import exact_quantiles, group_running_sum
from skarv.operators.sampling import systematic_sample
from skarv.operators.scaling import min_max, scale_between
from skarv.sources.records import REVIEW_COLUMNS, write_records
from skarv.sources.tables import read_table

LOW_P, HIGH_P = 0.01, 0.99
SAMPLE_RATIO, SAMPLE_START = 0.01, 7
SITE = ["longitude", "latitude", "altitude"]


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def one_row(spark: SparkSession, values: dict, ddl: str) -> DataFrame:
    """A one-row result built from values computed on the cluster."""
    return spark.createDataFrame([tuple(values.values())], ddl)


# Filters -------------------------------------------------------------------

def reviews_in_bbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews written strictly inside the study box."""
    return filter_bbox(reviews(spark, base_dir)).select("review_id", *SITE)


def rating_trim_outliers(spark: SparkSession, base_dir: str,
                         lo: float = 10.0, hi: float = 90.0) -> DataFrame:
    """Reviews whose rating is missing or strictly between fixed bounds."""
    return trim_outliers(reviews(spark, base_dir), "rating", lo, hi).select("review_id", "rating")


# Normalisation -------------------------------------------------------------

def normalize_review_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates in mixed spellings as ``yyyy/MM/dd`` text and as typed dates."""
    df = reviews(spark, base_dir)
    rd = normalize_date_text(F.col("review_date"))
    bd = normalize_date_text(F.col("user_birthday"))
    return df.select("review_id", rd.alias("review_date"), bd.alias("user_birthday"),
                     normalized_day(F.col("review_date")).alias("review_day"),
                     normalized_day(F.col("user_birthday")).alias("birth_day"))


def normalize_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperatures written in Fahrenheit or Celsius as Celsius numbers."""
    df = reviews(spark, base_dir)
    return df.select("review_id", "temperature", celsius(F.col("temperature")).alias("temperature_c"))


def minmax_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings scaled by the true minimum and maximum of all present ratings."""
    df = reviews(spark, base_dir)
    lo, hi = min_max(df, "rating")
    return df.select("review_id", "rating", scale_between(F.col("rating"), lo, hi).alias("rating_scaled"))


def standardized_columns(rating_scaled):
    """Output columns of a standardised review, given the scaled rating."""
    return [
        "review_id", "longitude", "latitude", "altitude",
        normalize_date_text(F.col("review_date")).alias("review_date"),
        celsius(F.col("temperature"), round_celsius=True).alias("temperature_c"),
        rating_scaled.alias("rating_scaled"),
        "user_id",
        normalize_date_text(F.col("user_birthday")).alias("user_birthday"),
        "nation", "career", "income",
    ]


def standardize(df: DataFrame) -> DataFrame:
    """Dates to ``yyyy/MM/dd``, temperature to Celsius, rating min-max scaled."""
    lo, hi = min_max(df, "rating")
    return df.select(*standardized_columns(scale_between(F.col("rating"), lo, hi)))


def review_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review with normalised dates, Celsius temperature and unit-range rating."""
    return standardize(reviews(spark, base_dir))


def review_standardize_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Standardised records written as pipe-delimited text, replacing the folder."""
    standardized = review_standardize(spark, base_dir)
    write_records(standardized, out_dir)
    return standardized


# Validation ----------------------------------------------------------------

def review_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct review row once (nulls compare equal)."""
    return reviews(spark, base_dir).distinct()


QUALITY_CHECKS = [
    "repeated_row", "rating_missing", "rating_out_of_range", "income_missing",
    "review_date_unparsed", "birthday_unparsed", "temperature_unparsed", "outside_box",
    "career_not_canonical", "nation_not_canonical",
]


def _not_canonical(col: str):
    c = F.col(col)
    return c != F.lower(F.regexp_replace(c, "^\\s+|\\s+\\z", ""))


def review_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each data-quality check, in one pass over the table."""
    df = reviews(spark, base_dir)
    flags = {
        "rating_missing": F.col("rating").isNull(),
        "rating_out_of_range": (F.col("rating") < 0) | (F.col("rating") > 100),
        "income_missing": F.col("income").isNull(),
        "review_date_unparsed": normalized_day(F.col("review_date")).isNull(),
        "birthday_unparsed": normalized_day(F.col("user_birthday")).isNull(),
        "temperature_unparsed": celsius(F.col("temperature")).isNull(),
        "outside_box": ~inside_box(),
        "career_not_canonical": _not_canonical("career"),
        "nation_not_canonical": _not_canonical("nation"),
    }
    per_id = df.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.coalesce(cond, F.lit(False)).cast("long")).alias(name) for name, cond in flags.items()])
    totals = per_id.agg(
        F.sum("_rows").alias("total_rows"),
        F.sum(F.col("_rows") - 1).alias("repeated_row"),
        *[F.sum(name).alias(name) for name in flags])
    stack = ", ".join(f"'{name}', {name}" for name in QUALITY_CHECKS)
    return totals.select(
        F.expr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check_name, failing)"), "total_rows"
    ).select("check_name",
             F.coalesce(F.col("failing"), F.lit(0)).cast("long").alias("failing"),
             F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"))


# Profiles ------------------------------------------------------------------

def monthly_career_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean present rating per month of review and career."""
    df = reviews(spark, base_dir).withColumn("_day", normalized_day(F.col("review_date")))
    return (df.where(F.col("_day").isNotNull())
            .groupBy(F.trunc("_day", "month").alias("month"), "career")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
                 F.avg("rating").alias("mean_rating")))


def age_in_years(birth, day):
    """Whole years completed from ``birth`` to ``day``; 29 February is reached on 1 March."""
    before_birthday = ((F.month(day) < F.month(birth))
                       | ((F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth))))
    return (F.year(day) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def reviewer_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewer age at review time per career."""
    df = reviews(spark, base_dir).select(
        "career", normalized_day(F.col("review_date")).alias("rd"),
        normalized_day(F.col("user_birthday")).alias("bd"))
    aged = df.where(F.col("rd").isNotNull() & F.col("bd").isNotNull()).withColumn(
        "age", age_in_years(F.col("bd"), F.col("rd")))
    return aged.groupBy("career").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("age").alias("min_age"),
        F.max("age").alias("max_age"), F.avg("age").alias("mean_age"))


def site_temperature_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review site: reviews, mean Celsius temperature and mean present rating."""
    df = reviews(spark, base_dir).withColumn("_c", celsius(F.col("temperature")))
    return df.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("_c").alias("mean_temperature_c"),
        F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating"),
    ).withColumn("inside_box", inside_box())


# Exact bounds --------------------------------------------------------------

def rating_bounds(df: DataFrame, col: str = "rating") -> tuple[int, float | None, float | None]:
    """n and the exact 1st and 99th percentile values by zero-based rank."""
    n, (lo, hi) = exact_quantiles(df.select(col), col, [LOW_P, HIGH_P])
    return n, lo, hi


def sorted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every present rating with its zero-based position in ascending order.

    Rows are salted by a hash of the row so a rating shared by a third of
    the table is still cut into many range chunks.
    """
    df = reviews(spark, base_dir).where(F.col("rating").isNotNull())
    salted = df.select("rating", F.xxhash64(*REVIEW_COLUMNS).alias("_salt"))
    ranked = group_running_sum(salted, [], ["rating", "_salt"], F.lit(1).cast("long"), "_end")
    return ranked.select((F.col("_end") - 1).alias("position"), "rating")


def rating_quantile_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 1st and 99th percentile ratings, no interpolation."""
    n, lo, hi = rating_bounds(reviews(spark, base_dir))
    return one_row(spark, {"n": n, "lo": lo, "hi": hi}, "n long, lo double, hi double")


def outlier_filter(df: DataFrame) -> DataFrame:
    """Study box and exact percentile trim, keeping rows without a rating."""
    _, lo, hi = rating_bounds(df)
    return trim_outliers(filter_bbox(df), "rating", lo, hi)


def rating_outlier_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews inside the box whose rating is missing or inside the exact bounds."""
    return outlier_filter(reviews(spark, base_dir)).select(*REVIEW_COLUMNS)


def rating_outlier_filter_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The filter job with its files: sorted ratings as a side output, kept records as text."""
    sorted_ratings(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/sorted_ratings")
    kept = rating_outlier_filter(spark, base_dir)
    write_records(kept, f"{out_dir}/records")
    return kept


def robust_scale_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings trimmed to the exact bounds, then scaled by them."""
    df = reviews(spark, base_dir)
    _, lo, hi = rating_bounds(df)
    kept = trim_outliers(df, "rating", lo, hi)
    return kept.select("review_id", "rating", scale_between(F.col("rating"), lo, hi).alias("rating_scaled"))


# Sampling ------------------------------------------------------------------

def career_systematic_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hundredth review per career in review_id order, from row 7."""
    sample = systematic_sample(reviews(spark, base_dir), ["career"], ["review_id"],
                               SAMPLE_RATIO, SAMPLE_START, out="row_in_career")
    return sample.select("career", "row_in_career",
                         *[c for c in REVIEW_COLUMNS if c != "career"])


def career_systematic_sample_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The 1% sample written as pipe-delimited text, replacing the folder."""
    sample = career_systematic_sample(spark, base_dir)
    write_records(sample, out_dir)
    return sample


def rating_sample(df: DataFrame) -> DataFrame:
    """The per-career 1% systematic sample of present ratings."""
    rated = df.where(F.col("rating").isNotNull()).select("career", "review_id", "rating")
    return systematic_sample(rated, ["career"], ["review_id"], SAMPLE_RATIO, SAMPLE_START,
                             out="row_in_career")


def career_rating_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per career, 1% of the present ratings by systematic sampling."""
    return rating_sample(reviews(spark, base_dir)).select("career", "row_in_career", "review_id", "rating")


def sample_bounds(df: DataFrame) -> tuple[int, float | None, float | None]:
    """Exact percentile bounds of the sampled ratings."""
    return rating_bounds(rating_sample(df))


def sampled_rating_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """1st and 99th percentile bounds estimated from the 1% sample."""
    m, lo, hi = sample_bounds(reviews(spark, base_dir))
    return one_row(spark, {"m": m, "lo": lo, "hi": hi}, "m long, lo double, hi double")


def prepare(df: DataFrame) -> DataFrame:
    """Sample bounds, box filter, trim, date and temperature normalisation, scaling.

    Bounds come from the sample of the whole input, before the box filter.
    The rest is one projection over one filtered scan.
    """
    _, lo, hi = sample_bounds(df)
    kept = trim_outliers(filter_bbox(df), "rating", lo, hi)
    return kept.select(*standardized_columns(scale_between(F.col("rating"), lo, hi)))


def review_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-pass preparation of the review table."""
    return prepare(reviews(spark, base_dir))


def review_prepare_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Preparation with its files: the sampled ratings, then the prepared records as text."""
    df = reviews(spark, base_dir)
    rating_sample(df).write.mode("overwrite").parquet(f"{out_dir}/sample")
    prepared = prepare(df)
    write_records(prepared, f"{out_dir}/records")
    return prepared


def career_rating_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared reviews and their mean bound-scaled rating per career."""
    prepared = review_prepare(spark, base_dir)
    return prepared.groupBy("career").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating_scaled").alias("rated"),
        F.avg("rating_scaled").alias("mean_scaled"))


def review_export_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write prepared records as pipe-delimited text and return the written lines."""
    from skarv.session import scratch_path
    path = out_dir or scratch_path(spark, "review_export")
    write_records(review_prepare(spark, base_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# Approximate statistics ----------------------------------------------------

def approx_rating_bounds(spark: SparkSession, base_dir: str, accuracy: int = 100000) -> DataFrame:
    """1st and 99th percentile ratings from a quantile sketch (rank error n/accuracy)."""
    df = reviews(spark, base_dir)
    return df.agg(
        F.count("rating").alias("n"),
        F.percentile_approx("rating", [LOW_P, HIGH_P], accuracy).alias("_q"),
    ).select("n", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def approx_distinct_users_per_career(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact reviews and a HyperLogLog++ estimate of distinct reviewers per career."""
    return reviews(spark, base_dir).groupBy("career").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_site_rating_median(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median rating per site from a quantile sketch, partially aggregated before the shuffle."""
    df = reviews(spark, base_dir).where(F.col("rating").isNotNull())
    return df.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median"))
