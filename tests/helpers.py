"""Small hand-made input tables for job tests; every row built here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

REVIEWS_DDL = ("review_id string, longitude double, latitude double, altitude double, review_date string, "
               "temperature string, rating double, user_id string, user_birthday string, nation string, "
               "career string, income double")
DEFAULTS = dict(longitude=9.5, latitude=57.0, altitude=12.0, review_date="2018-3-7", temperature="20.5℃",
                rating=50.0, user_id="u1", user_birthday="1980-1-1", nation="denmark", career="teacher",
                income=1000.0)
COLUMNS = [c.split()[0] for c in REVIEWS_DDL.split(", ")]


def write_reviews(spark: SparkSession, folder, rows: list[dict]) -> str:
    """Write ``reviews.parquet`` with the given rows; missing fields take defaults."""
    data = [tuple(({**DEFAULTS, **r}).get(c) for c in COLUMNS) for r in rows]
    spark.createDataFrame(data, REVIEWS_DDL).write.mode("overwrite").parquet(f"{folder}/reviews.parquet")
    return str(folder)


def write_table(spark: SparkSession, folder, name: str, rows: list[tuple], ddl: str) -> str:
    spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
