"""Loading a directed graph from vertex and edge lists.

The graph is ``vertices(id)`` and ``edges(src, dst)``: distinct listed
vertex ids, and distinct edges whose two ends are both listed (compared as
exact text).  Self-loops stay, parallel edges collapse, vertices without
edges stay.  Edges naming an unlisted vertex are kept aside as a quarantine
instead of failing the load or vanishing silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skarv.session import Materialized


@dataclass
class Graph:
    vertices: DataFrame   # id
    edges: DataFrame      # src, dst

    def out_degrees(self) -> DataFrame:
        """``id, out_degree`` for vertices with at least one out-edge."""
        return self.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))

    def in_degrees(self) -> DataFrame:
        return self.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))

    def degrees(self) -> DataFrame:
        """Every vertex with its out- and in-degree, 0 when none."""
        return (self.vertices.join(self.out_degrees(), "id", "left")
                .join(self.in_degrees(), "id", "left")
                .select("id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                        F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def listed_vertices(vertex_rows: DataFrame, id_col: str = "vertex_id") -> DataFrame:
    return vertex_rows.select(F.col(id_col).alias("id")).distinct()


def _written_vertices(vertex_rows: DataFrame, id_col: str) -> DataFrame:
    return Materialized(vertex_rows.sparkSession, "vertices", keep=1).write(listed_vertices(vertex_rows, id_col))


def load_graph(vertex_rows: DataFrame, edge_rows: DataFrame, id_col: str = "vertex_id") -> Graph:
    """The clean graph: listed vertices and distinct edges between them.

    Membership is checked with two left-semi joins on distinct edges.  The
    vertices are written once and read again: only then do both sides of the
    joins have a shuffle of their own, which adaptive execution needs to split
    a hub that holds a large share of the edges.
    """
    vertices = _written_vertices(vertex_rows, id_col)
    distinct = edge_rows.select("src", "dst").distinct()
    ok = (distinct.join(vertices.select(F.col("id").alias("src")), "src", "left_semi")
          .join(vertices.select(F.col("id").alias("dst")), "dst", "left_semi")
          .select("src", "dst"))
    return Graph(vertices, ok)


def dangling_edges(vertex_rows: DataFrame, edge_rows: DataFrame, id_col: str = "vertex_id") -> DataFrame:
    """Distinct edges naming an unlisted vertex: which end is missing and how many rows."""
    vertices = _written_vertices(vertex_rows, id_col)
    pairs = edge_rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edge_rows"))
    marked = (pairs.join(vertices.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok")), "src", "left")
              .join(vertices.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok")), "dst", "left"))
    src_ok = F.coalesce("_src_ok", F.lit(False))
    dst_ok = F.coalesce("_dst_ok", F.lit(False))
    missing = (F.when(~src_ok & ~dst_ok, F.lit("both")).when(~src_ok, F.lit("src"))
               .when(~dst_ok, F.lit("dst")))
    return (marked.where(~(src_ok & dst_ok))
            .select("src", "dst", missing.alias("missing"), "edge_rows"))


def write_graph(vertex_rows: DataFrame, edge_rows: DataFrame, out_dir: str) -> Graph:
    """Load and write the vertex table, edge table and quarantined edges."""
    g = load_graph(vertex_rows, edge_rows)
    g.vertices.write.mode("overwrite").parquet(f"{out_dir}/vertices")
    g.edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    dangling_edges(vertex_rows, edge_rows).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return g
