"""Grouping related failures into incidents for investigation."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, struct

from yieldlab.functions.metrics import row_count
from yieldlab.functions.times import time_bucket
from yieldlab.operators.components import connected_components
from yieldlab.operators.lookups import Lookup
from yieldlab.operators.selection import filter_failed, drop_nulls
from yieldlab.operators.sequences import with_session_start
from yieldlab.sources.scratch import materialize

_LINK_COLUMNS = ("chip_id", "operator_id")


def failure_incidents(
    tests: DataFrame, within: timedelta = timedelta(minutes=30), min_failures: int = 3
) -> DataFrame:
    """Transitively group failures that share a chip or operator and are at most ``within`` apart.

    To avoid a pairwise self-join, failures are sessionised into bursts per chip and per operator.
    Each burst is a graph node, and each failure is an edge from its chip's burst to its operator's.
    Incidents are the connected components of this graph.
    """
    bucketed_failures = materialize(
        drop_nulls(filter_failed(tests), "event_ts")
        .select("event_id", *_LINK_COLUMNS, "event_ts")
        .distinct()
        .groupBy(*_LINK_COLUMNS, time_bucket(col("event_ts"), within).alias("slot"))
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            row_count().alias("failures"),
        )
    )
    bursts = Lookup.stored(_assign_burst_ids(bucketed_failures, within))

    def with_burst_id(df: DataFrame, link_col: str, output_col: str) -> DataFrame:
        matches_link = col("link") == link_col
        link_bursts = bursts.part(
            lambda buckets: buckets.filter(matches_link)
            .drop("link")
            .toDF(link_col, "slot", output_col)
        )
        return link_bursts.join_to(df, [link_col, "slot"], "left")

    failures_with_node = with_burst_id(bucketed_failures, "chip_id", "node")
    # Edges span short intervals, so partitioning by day resolves nearly all of them within a task.
    edges = (
        with_burst_id(failures_with_node, "operator_id", "other")
        .withColumn("day", col("started_at").cast("date"))
        .hint("rebalance", "day")
        .select("node", coalesce("other", "node"))
    )
    return (
        connected_components(edges)
        .join_to(failures_with_node, ["node"])
        .groupBy("component", "chip_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
        )
        .groupBy("component")
        .agg(
            F.min(struct("started_at", col("chip_id").alias("first_chip_id"))).alias(
                "first"
            ),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            row_count().alias("chips"),
        )
        .filter(col("failures") >= min_failures)
        .select("first.*", "ended_at", "failures", "chips")
    )


def _assign_burst_ids(bucketed_failures: DataFrame, within: timedelta) -> DataFrame:
    """Assign a ``burst`` ID to each time bucket with failures, per non-empty chip or operator ID."""
    buckets = (
        bucketed_failures.unpivot(
            ["slot", "started_at", "ended_at"], list(_LINK_COLUMNS), "link", "actor"
        )
        .filter(col("actor") != "")
        .groupBy("link", "actor", "slot")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
        )
    )
    burst_id = F.min("slot_id").over(
        Window.partitionBy("link", "actor", "session_start")
    )
    return (
        with_session_start(buckets, ["link", "actor"], within)
        .withColumn("slot_id", monotonically_increasing_id())
        .select("link", "actor", "slot", burst_id.alias("burst"))
    )
