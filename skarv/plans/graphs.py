"""Graph jobs over the vertex and edge lists.

Every job first loads the clean graph: distinct listed vertices and distinct
edges whose two ends are listed (``skarv.graph.model``).  ``worker`` is the
number of the input file that listed a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skarv.graph import algorithms
from skarv.graph.components import connected_nodes
from skarv.graph.model import Graph, dangling_edges, load_graph, write_graph
from skarv.graph.pregel import pregel
from skarv.sources.records import write_records
from skarv.session import Materialized
from skarv.sources.tables import read_table

SOURCE = "0"
TOP = 100


def raw(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "graph_vertices"), read_table(spark, base_dir, "graph_edges")


def graph(spark: SparkSession, base_dir: str) -> Graph:
    v, e = raw(spark, base_dir)
    return load_graph(v, e)


def graph_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean edge set: distinct edges between listed vertices, self-loops kept."""
    return graph(spark, base_dir).edges


def graph_load_job(spark: SparkSession, base_dir: str, out_dir: str) -> Graph:
    """Write the vertex table, the edge table and the quarantined edges."""
    v, e = raw(spark, base_dir)
    return write_graph(v, e, out_dir)


def dangling_edge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges naming a vertex missing from the vertex lists."""
    v, e = raw(spark, base_dir)
    return dangling_edges(v, e)


# Degrees and profiles ------------------------------------------------------

def vertex_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out- and in-degree of every vertex."""
    return graph(spark, base_dir).degrees().withColumnRenamed("id", "vertex_id")


def degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices per out-degree and per in-degree value."""
    deg = graph(spark, base_dir).degrees()
    both = deg.select(F.inline(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")))))
    return both.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile: raw and loaded counts, self-loops, isolated and sink vertices, bad rows.

    The loaded edges and the degree table are written once to the shared
    folder; every figure is then a scalar subquery over those small tables
    or over a single scan of the raw lists, with no pairing of tables.
    """
    v_rows, e_rows = raw(spark, base_dir)
    g = load_graph(v_rows, e_rows)
    store = Materialized(spark, "graph-size", keep=3)
    edges = store.write(g.edges)
    deg = store.write(Graph(g.vertices, edges).degrees())
    listed = g.vertices.select(F.col("id").alias("src"))
    bad = (e_rows.join(listed, "src", "left_anti")
           .unionByName(e_rows.join(listed, "src", "left_semi")
                        .join(listed.withColumnRenamed("src", "dst"), "dst", "left_anti")))
    figures = {
        "vertex_rows": v_rows.select(F.count(F.lit(1))),
        "vertices": deg.select(F.count(F.lit(1))),
        "edge_rows": e_rows.select(F.count(F.lit(1))),
        "edges": edges.select(F.count(F.lit(1))),
        "self_loops": edges.select(F.count_if(F.col("src") == F.col("dst"))),
        "isolated": deg.select(F.count_if((F.col("out_degree") == 0) & (F.col("in_degree") == 0))),
        "sinks": deg.select(F.count_if(F.col("out_degree") == 0)),
        "bad_edge_rows": bad.select(F.count(F.lit(1))),
    }
    return spark.range(1).select(*[df.scalar().cast("long").alias(name) for name, df in figures.items()])


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input file number: vertex and edge rows, raw and after loading."""
    v_rows, e_rows = raw(spark, base_dir)
    g = load_graph(v_rows, e_rows)
    v_stats = v_rows.groupBy("worker").agg(F.count(F.lit(1)).alias("vertex_rows"),
                                            F.count_distinct("vertex_id").alias("vertices"))
    e_all = e_rows.groupBy("worker").agg(F.count(F.lit(1)).alias("edge_rows"))
    e_loaded = (e_rows.select("worker", "src", "dst").distinct()
                .join(g.edges, ["src", "dst"], "left_semi")
                .groupBy("worker").agg(F.count(F.lit(1)).alias("edges")))
    joined = v_stats.join(e_all, "worker", "full").join(e_loaded, "worker", "full")
    return joined.select("worker", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("vertex_rows", "vertices", "edge_rows", "edges")])


# One message pass ----------------------------------------------------------

def neighbor_outdegree_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vertex sends its out-degree to its out-neighbours, which sum it."""
    g = graph(spark, base_dir)
    sent = g.edges.join(g.out_degrees().withColumnRenamed("id", "src"), "src")
    got = sent.groupBy("dst").agg(F.count(F.lit(1)).alias("messages"),
                                  F.sum("out_degree").alias("msg_sum"))
    return (g.vertices.join(got.withColumnRenamed("dst", "id"), "id", "left")
            .select(F.col("id").alias("vertex_id"),
                    F.coalesce("messages", F.lit(0)).alias("messages"), F.col("msg_sum").cast("long")))


def min_inbound_neighbor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The least id (byte order) among the vertices pointing to each vertex."""
    g = graph(spark, base_dir)
    got = g.edges.groupBy("dst").agg(F.min("src").alias("min_in"))
    return (g.vertices.join(got.withColumnRenamed("dst", "id"), "id", "left")
            .select(F.col("id").alias("vertex_id"), "min_in"))


# PageRank ------------------------------------------------------------------

def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank after ten iterations with damping 0.85; sink mass is dropped."""
    run = algorithms.pagerank(graph(spark, base_dir))
    return run.ranks.select(F.col("id").alias("vertex_id"), "rank")


def pagerank_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """PageRank written as text, one ``vertex|rank`` per line."""
    ranks = pagerank(spark, base_dir)
    write_records(ranks, out_dir)
    return ranks


def pagerank_top_vertices(spark: SparkSession, base_dir: str, top: int = TOP) -> DataFrame:
    """The vertices of highest rank, ties by id, as a distributed top-k."""
    ranks = pagerank(spark, base_dir)
    best = ranks.orderBy(F.col("rank").desc(), F.col("vertex_id").asc()).limit(top)
    # Numbering runs over the ``top`` rows kept by the distributed top-k only.
    order = Window.orderBy(F.col("rank").desc(), F.col("vertex_id").asc())
    return best.select(F.row_number().over(order).cast("int").alias("position"), "vertex_id", "rank")


def pagerank_mass_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rank and rank held by sinks at every iteration."""
    run = algorithms.pagerank(graph(spark, base_dir), trace_mass=True)
    return spark.createDataFrame([(t, run.vertices, total, sink) for t, total, sink in run.mass],
                                 "iteration int, vertices long, total_rank double, sink_rank double")


# Hop counts ----------------------------------------------------------------

def hops_table(spark: SparkSession, base_dir: str) -> tuple[Graph, DataFrame]:
    g = graph(spark, base_dir)
    run = algorithms.hop_counts(g, SOURCE)
    return g, run.state.select("id", F.col("value").cast("int").alias("hops"))


def shortest_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hop count of the shortest directed path from vertex 0; null when unreachable."""
    _, hops = hops_table(spark, base_dir)
    return hops.withColumnRenamed("id", "vertex_id")


def shortest_paths_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Hop counts written as text, one ``vertex|hops`` per line."""
    hops = shortest_paths(spark, base_dir)
    write_records(hops, out_dir)
    return hops


def hop_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices at each hop distance from vertex 0, and the unreachable ones."""
    _, hops = hops_table(spark, base_dir)
    return hops.groupBy("hops").agg(F.count(F.lit(1)).alias("vertices"))


def sssp_superstep_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per superstep: vertices computing, vertices first reached, messages sent.

    Derived from the final hop counts: frontier s is the set of vertices at
    distance s; at step s it sends one message per out-edge, and the
    vertices computing at step s are the destinations of frontier s - 1.
    """
    g, hops = hops_table(spark, base_dir)
    n = g.vertices.count()
    outdeg = g.out_degrees()
    reached = hops.where(F.col("hops").isNotNull())
    per_step = (reached.join(outdeg, "id", "left")
                .groupBy(F.col("hops").alias("step"))
                .agg(F.count(F.lit(1)).alias("newly_reached"),
                     F.coalesce(F.sum("out_degree"), F.lit(0)).alias("messages")))
    receivers = (g.edges.join(reached.select(F.col("id").alias("src"), "hops"), "src")
                 .select((F.col("hops") + 1).alias("step"), "dst").distinct()
                 .groupBy("step").agg(F.count(F.lit(1)).alias("active")))
    last = receivers.agg(F.max("step")).first()[0]
    last = 0 if last is None else int(last)
    if n == 0:
        return spark.createDataFrame([], "step int, active long, newly_reached long, messages long")
    steps = spark.range(0, last + 1).select(F.col("id").cast("int").alias("step"))
    out = steps.join(per_step, "step", "left").join(receivers, "step", "left")
    return out.select(
        "step",
        F.when(F.col("step") == 0, F.lit(n)).otherwise(F.coalesce("active", F.lit(0))).cast("long").alias("active"),
        F.coalesce("newly_reached", F.lit(0)).cast("long").alias("newly_reached"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


def superstep_message_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per superstep and sending file number in the hop-count run."""
    v_rows, _ = raw(spark, base_dir)
    g, hops = hops_table(spark, base_dir)
    worker = v_rows.groupBy(F.col("vertex_id").alias("id")).agg(F.min("worker").alias("worker"))
    senders = (hops.where(F.col("hops").isNotNull()).join(worker, "id")
               .join(g.out_degrees(), "id", "left"))
    out = senders.groupBy(F.col("hops").alias("step"), "worker").agg(
        F.count(F.lit(1)).alias("senders"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("messages"))
    return out.where(F.col("messages") > 0).select(
        F.col("step").cast("int"), "worker", "senders", F.col("messages").cast("long"))


# A user vertex program -----------------------------------------------------

def pregel_vertex_program(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-ancestor labels: the smallest id that can reach each vertex.

    A vertex program with a minimum combiner and an aggregator: every vertex
    starts with its own id, sends its label along its out-edges and keeps the
    least label it hears, until no label changes.  The aggregator counts
    active vertices per superstep.  Output: each vertex, its label and the
    number of supersteps the run took.
    """
    g = graph(spark, base_dir)
    run = pregel(g, F.col("id"), send=lambda v: v, merge=F.min,
                 update=lambda value, msg: F.least(value, msg),
                 aggregators={"active_vertices": F.count_if("active")})
    return run.state.select(F.col("id").alias("vertex_id"), F.col("value").alias("label"),
                            F.lit(len(run.steps)).alias("supersteps"))


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The connected part of every vertex, ignoring edge directions, and its size."""
    g = graph(spark, base_dir)
    scratch = Materialized(spark, "connected-parts")
    parts = connected_nodes(g.edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labelled = scratch.write(g.vertices.select(F.col("id").alias("node")).join(parts, "node", "left").select(
        F.col("node").alias("vertex_id"), F.coalesce("component", "node").alias("component_id")))
    # Written and read again, the sizes get a shuffle of their own, so a giant part can be split.
    sizes = scratch.write(labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")))
    return labelled.join(sizes, "component_id").select("vertex_id", "component_id", "component_size")


def core_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep each vertex lies in the densely knit part of the graph, whatever the direction of edges."""
    found = algorithms.core_numbers(graph(spark, base_dir)).state
    return found.select(F.col("id").alias("vertex_id"), F.col("value.neighbours").alias("neighbours"),
                        F.col("value.core").cast("int").alias("core"))
