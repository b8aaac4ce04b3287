"""Vertex-centric computation in supersteps, written as DataFrame joins.

A vertex program is three column callbacks and a combiner:

* ``send(src_value)`` - the message an active vertex sends along each
  out-edge (null sends nothing);
* ``merge`` - an aggregate function combining the messages of one
  destination, e.g. ``F.sum`` or ``F.min``; Spark combines map-side before
  the shuffle, as a Pregel combiner does;
* ``update(value, message)`` - the new value of a vertex that received a
  message.

Superstep 0 runs on every vertex; afterwards a vertex is active when a
message changed its value, otherwise it has voted to halt.  The run ends
when no message is sent.  The edges are placed once by source and stay there;
only active vertices send to them, so late supersteps touch only the frontier.  The
state and the combined messages are written to the shared folder every
superstep, which cuts the lineage, lets a run survive lost executors and
lets the per-step counts read small columnar files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skarv.graph.model import Graph
from skarv.graph.program import delivered, place_edges
from skarv.session import BucketedTables, Materialized


def aggregate_messages(senders: DataFrame, edges: DataFrame, send: Callable[[Column], Column],
                       merge: Callable[[Column], Column]) -> DataFrame:
    """One message pass: ``dst, msg, messages`` (combined value and raw count)."""
    raw = (senders.join(edges, senders["id"] == edges["src"])
           .select(F.col("dst"), send(F.col("value")).alias("_msg"))
           .where(F.col("_msg").isNotNull()))
    return raw.groupBy("dst").agg(merge(F.col("_msg")).alias("msg"), F.count(F.lit(1)).alias("messages"))


@dataclass
class Superstep:
    step: int
    active: int          # vertices that computed in this superstep
    changed: int         # vertices whose value changed (they send next)
    messages: int        # messages sent in this superstep, before combining
    aggregates: dict = field(default_factory=dict)


@dataclass
class PregelRun:
    state: DataFrame     # id, value
    steps: list[Superstep]


def pregel(graph: Graph, initial: Column, send: Callable[[Column], Column],
           merge: Callable[[Column], Column], update: Callable[[Column, Column], Column],
           max_steps: int | None = None, aggregators: dict[str, Column] | None = None) -> PregelRun:
    """Run a vertex program to quiescence; returns final values and per-step counts.

    ``initial`` is evaluated over the vertex table (column ``id``).
    ``aggregators`` are aggregate columns over the state (``id``, ``value``,
    ``active``) reported after every superstep.  Counts and aggregates are
    observed while each state and message table is written, so they cost
    no extra pass.  A program that still sends messages in superstep
    ``max_steps`` raises instead of returning unfinished values.
    """
    aggs = aggregators or {}
    spark = graph.vertices.sparkSession
    placed = BucketedTables(spark, "pregel-graph")
    states = Materialized(spark, "pregel-state")
    messages = Materialized(spark, "pregel-messages", keep=1)
    edges, hubs = place_edges(placed, Graph(graph.vertices, Materialized(spark, "pregel-edges").write(graph.edges)))

    def write_state(df: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        out = states.write(df.observe(seen, F.count_if("active").alias("_changed"),
                                      F.count(F.lit(1)).alias("_all"),
                                      *[a.alias(k) for k, a in aggs.items()]))
        return out, seen.get

    state, info = write_state(graph.vertices.select("id", initial.alias("value"), F.lit(True).alias("active")))
    steps: list[Superstep] = []
    computing = None
    for step in count():
        senders = state.where("active").select(F.col("id").alias("src"), send(F.col("value")).alias("message"))
        sent_now = delivered(senders.where("message is not null"), edges, hubs).groupBy("id").agg(
            merge(F.col("message")).alias("msg"), F.count(F.lit(1)).alias("messages"))
        seen = Observation()
        msgs = messages.write(sent_now.observe(
            seen, F.coalesce(F.sum("messages"), F.lit(0)).alias("sent"), F.count(F.lit(1)).alias("receivers")))
        sent = seen.get
        steps.append(Superstep(step, int(info["_all"] if computing is None else computing),
                               int(info["_changed"]), int(sent["sent"]), {k: info[k] for k in aggs}))
        if sent["sent"] == 0:
            break
        if step == max_steps:
            raise RuntimeError(f"messages are still being sent after {max_steps} supersteps")
        joined = state.join(msgs.select("id", "msg"), "id", "left")
        new_value = (F.when(F.col("msg").isNotNull(), update(F.col("value"), F.col("msg")))
                     .otherwise(F.col("value")))
        changed = F.col("msg").isNotNull() & ~new_value.eqNullSafe(F.col("value"))
        state, info = write_state(joined.select("id", new_value.alias("value"), changed.alias("active")))
        computing = int(sent["receivers"])
    messages.close()
    return PregelRun(state.select("id", "value"), steps)
