"""Learning and graph inputs that arrive as text files, loaded into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skarv.plans.learning import LABELED_DIM, POINT_DIM
from skarv.session import scratch_path
from skarv.sources import text
from skarv.sources.tables import read_table

SOURCES = ("points", "labeled_points", "vertices", "edges")


def export_lines(spark: SparkSession, base_dir: str, text_dir: str) -> None:
    """Write the point tables and graph lists as text, one line per row, under ``<text_dir>/<source>``."""
    def numbers(features: str) -> Column:
        # A missing value is an empty field, a missing array no field at all.
        return F.array_join(F.transform(features, lambda x: F.coalesce(x.cast("string"), F.lit(""))), ",")

    lines = {
        "points": F.concat_ws(",", F.col("point_id").cast("string"), numbers("features")),
        "labeled_points": F.concat_ws("\t", F.col("label").cast("string"), numbers("features")),
        "vertices": F.col("vertex_id"),
        "edges": F.concat_ws("\t", "src", "dst"),
    }
    tables = dict(zip(SOURCES, ("points", "labeled_points", "graph_vertices", "graph_edges")))
    for source, line in lines.items():
        read_table(spark, base_dir, tables[source]).select(line.alias("value")).write.text(f"{text_dir}/{source}")


def load_lines(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """Load the text under ``text_dir`` and report, per source, what was read, rejected and loaded.

    The typed tables go to ``<out_dir>/<source>``; lines that aren't valid go to
    ``<out_dir>/rejected/<source>`` with the reason.  Points and labelled points keep repeated
    rows, vertices and edges are distinct.  ``value_sum`` adds up all loaded features.
    """
    lines = {source: text.text_lines(spark, f"{text_dir}/{source}") for source in SOURCES}

    def split(source: str, parsed: DataFrame, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
        return text.split_lines(parsed, f"{out_dir}/{source}", f"{out_dir}/rejected/{source}", distinct)

    found = {
        "points": split("points", text.parsed_points(lines["points"], POINT_DIM)),
        "labeled_points": split("labeled_points", text.parsed_labeled(lines["labeled_points"], LABELED_DIM)),
        "vertices": split("vertices", text.parsed_vertices(lines["vertices"]), distinct=True),
    }
    found["edges"] = split("edges", text.parsed_edges(lines["edges"], found["vertices"][0]), distinct=True)
    added = F.sum(F.aggregate("features", F.lit(0.0), lambda total, x: total + x))
    report = None
    for source, (table, rejected) in found.items():
        total = added if "features" in table.columns else F.lit(None).cast("double")
        row = (lines[source].agg(F.count(F.lit(1)).alias("lines"))
               .crossJoin(rejected.agg(F.count(F.lit(1)).alias("rejected")))
               .crossJoin(table.agg(F.count(F.lit(1)).alias("loaded"), total.alias("value_sum")))
               .select(F.lit(source).alias("source"), "lines", "rejected", "loaded", "value_sum"))
        report = row if report is None else report.unionByName(row)
    return report


def text_inputs_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables as text in a new folder, then load them from the text alone."""
    out_dir = out_dir or scratch_path(spark, "text-inputs")
    export_lines(spark, base_dir, f"{out_dir}/text")
    return load_lines(spark, f"{out_dir}/text", f"{out_dir}/tables")
