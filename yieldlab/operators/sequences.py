"""Failure run detection and sessionization over a chip's or an operator's tests.

A check unit is retested continuously and can account for a large share of all rows, so no window
here covers a key's full history. Rows are first aggregated within time buckets, and only one or
two rows per bucket enter the window that spans the buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from yieldlab.functions.times import interval, time_bucket
from yieldlab.operators.joins import prefilter_by_keys
from yieldlab.operators.selection import filter_failed

_RUN_SLOT = timedelta(hours=1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def find_failure_runs(tests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the maximal runs of consecutive failed attempts for each key.

    Tests with the same key and timestamp form one attempt, which fails if any of them fails. A run
    has ``started_at``, ``ended_at``, ``attempts`` and ``recovered_at``, the timestamp of the next
    passing attempt. ``recovered_at`` also identifies the run and is null while the run is open.
    """
    event_ts = col("event_ts")
    passed = col("passed")
    # Most keys have no failures, so filter them out before the three shuffles below.
    candidates = prefilter_by_keys(tests, filter_failed(tests), keys)
    attempts = candidates.groupBy(*keys, event_ts).agg(bool_and(passed).alias("passed"))

    bucket_window = Window.partitionBy(*keys, "slot")
    descending_window = bucket_window.orderBy(event_ts.desc()).rowsBetween(
        *_CUMULATIVE_FRAME
    )
    segments = (
        attempts.withColumn("slot", time_bucket(event_ts, _RUN_SLOT))
        .withColumn("next_pass", F.min(when(passed, event_ts)).over(descending_window))
        .groupBy(*keys, "slot", "next_pass")
        .agg(
            F.min(when(~passed, event_ts)).alias("started_at"),
            F.max(when(~passed, event_ts)).alias("ended_at"),
            count_if(~passed).alias("attempts"),
        )
    )

    # A segment between two passes in one bucket is a complete run and gets its own window partition.
    # Only a bucket's first pass and its trailing failures can affect other buckets.
    next_pass = col("next_pass")
    segments = segments.withColumn(
        "whole_run", when(next_pass > F.min(next_pass).over(bucket_window), next_pass)
    ).filter(isnull("whole_run") | (col("attempts") > 0))
    cross_bucket_window = (
        Window.partitionBy(*keys, "whole_run")
        .orderBy(desc("slot"), next_pass.desc_nulls_first())
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        segments.withColumn("recovered_at", F.min(next_pass).over(cross_bucket_window))
        .filter(col("attempts") > 0)
        .groupBy(*keys, "whole_run", "recovered_at")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
        )
        .select(*keys, "started_at", "ended_at", "attempts", "recovered_at")
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_start``, assigning a key's spans at most ``gap`` apart to the same session.

    Spans run from ``started_at`` to ``ended_at`` and may overlap. Pre-aggregate rows by
    ``time_bucket(time, gap)``: rows in one bucket always share a session, and this limits each key
    to one span per bucket.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("started_at") > max_previous_end + interval(gap), lit(True)
    )
    return spans.withColumn(
        "session_start", when(is_new_session, col("started_at"))
    ).withColumn("session_start", F.max("session_start").over(window))
