"""Streaming jobs that track per-chip state.

Spark's stateful operators process all rows for a key in one task. These jobs instead pre-aggregate
each micro-batch, then merge it with the existing output for the same chips.
"""

import operator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    get,
    isnull,
    lit,
    ntile,
    sort_array,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from yieldlab.functions.metrics import failure_count, row_count
from yieldlab.functions.times import interval, time_bucket
from yieldlab.operators.joins import prefilter_by_keys
from yieldlab.operators.selection import filter_failed, drop_nulls, get_latest_records
from yieldlab.operators.sequences import with_session_start
from yieldlab.session import cached
from yieldlab.sources.batch_log import BatchLog, keep_latest_by
from yieldlab.streaming.runner import Runner

_ALERT_KEYS = ("chip_id", "chip_type", "fab")
_SESSION_KEYS = ("fab", "chip_id")

# Maximum number of time ranges in a filter. Adjacent years are merged to stay within the limit.
_MAX_PERIODS = 20


@dataclass(frozen=True)
class RepeatFailureAlerts:
    """Emits one alert per chip and fab, starting with the batch that reaches ``min_failures``."""

    spark: SparkSession
    path: str
    min_failures: int = 3

    def start(self, tests_df: DataFrame, runner: Runner) -> StreamingQuery:
        failures_df = drop_nulls(filter_failed(tests_df), "event_ts").select(
            *_ALERT_KEYS, "event_ts"
        )
        return runner.start(failures_df, self._add)

    def history(self) -> DataFrame:
        """Return every version of each alert, with the ``batch`` that created or updated it."""
        return self._alerts(self._log.history())

    def read(self) -> DataFrame:
        """Return the latest version of each alert."""
        return get_latest_records(
            self._alerts(self._log.read()), _ALERT_KEYS, ["batch"]
        ).drop("batch")

    def _alerts(self, state_df: DataFrame) -> DataFrame:
        return state_df.filter(col("failure_count") >= self.min_failures).select(
            *_ALERT_KEYS,
            "failure_count",
            get("first_times", 0).alias("first_failed_at"),
            get("first_times", self.min_failures - 1).alias("alert_at"),
            "last_failed_at",
            "batch",
        )

    @property
    def _log(self) -> BatchLog:
        schema_ddl = (
            "chip_id string, chip_type string, fab string, failure_count long, "
            "first_times array<timestamp_ntz>, last_failed_at timestamp_ntz"
        )
        return BatchLog(self.spark, self.path, schema_ddl, keep_latest_by(_ALERT_KEYS))

    def _add(self, failures_df: DataFrame, batch_id: int) -> None:
        with cached(failures_df):
            totals_df = failures_df.groupBy(*_ALERT_KEYS).agg(
                row_count().alias("failure_count"),
                F.max("event_ts").alias("last_failed_at"),
            )
            row_number = F.row_number().over(
                Window.partitionBy(*_ALERT_KEYS).orderBy("event_ts")
            )
            earliest_df = (
                failures_df.withColumn("place", row_number)
                .filter(col("place") <= self.min_failures)
                .select(*_ALERT_KEYS, array("event_ts").alias("first_times"))
            )
            history_df = self._log.read().filter(col("batch") < batch_id)
            state_df = get_latest_records(
                prefilter_by_keys(history_df, failures_df, _ALERT_KEYS),
                _ALERT_KEYS,
                ["batch"],
            )
            failure_times = sort_array(flatten(collect_list("first_times")))
            merged_df = (
                state_df.unionByName(totals_df, allowMissingColumns=True)
                .unionByName(earliest_df, allowMissingColumns=True)
                .groupBy(*_ALERT_KEYS)
                .agg(
                    F.sum("failure_count").alias("failure_count"),
                    F.slice(failure_times, 1, self.min_failures).alias("first_times"),
                    F.max("last_failed_at").alias("last_failed_at"),
                )
            )
            self._log.write(merged_df, batch_id)


@dataclass(frozen=True)
class ChipSessions:
    """Sessionizes tests by fab and chip; inactivity longer than ``gap`` ends a session."""

    spark: SparkSession
    path: str
    gap: timedelta = timedelta(minutes=30)

    def start(self, tests_df: DataFrame, runner: Runner) -> StreamingQuery:
        timestamped_df = drop_nulls(tests_df, "event_ts").select(
            *_SESSION_KEYS, "event_ts", "passed"
        )
        return runner.start(timestamped_df, self._add)

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._log.current()

    @property
    def _log(self) -> BatchLog:
        schema_ddl = (
            "fab string, chip_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "tests long, failures long"
        )
        return BatchLog(self.spark, self.path, schema_ddl, self._current)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each session.

        Sessions only grow or merge, so the latest version supersedes any that it overlaps.
        """
        sessionized_df = with_session_start(versions_df, _SESSION_KEYS, self.gap)
        latest_df = get_latest_records(
            sessionized_df, [*_SESSION_KEYS, "session_start"], ["batch"]
        )
        return latest_df.drop("session_start")

    def _add(self, tests_df: DataFrame, batch_id: int) -> None:
        bucket = time_bucket(col("event_ts"), self.gap).alias("slot")
        buckets_df = tests_df.groupBy(*_SESSION_KEYS, bucket).agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            row_count().alias("tests"),
            failure_count().alias("failures"),
        )
        with cached(buckets_df):
            history_df = self._log.read().filter(
                (col("batch") < batch_id) & self._is_near(buckets_df)
            )
            state_df = self._current(
                prefilter_by_keys(history_df, buckets_df, _SESSION_KEYS)
            )
            intervals_df = state_df.unionByName(buckets_df, allowMissingColumns=True)
            updated_df = (
                with_session_start(intervals_df, _SESSION_KEYS, self.gap)
                .groupBy(*_SESSION_KEYS, col("session_start").alias("started_at"))
                .agg(
                    F.max("ended_at").alias("ended_at"),
                    F.sum("tests").alias("tests"),
                    F.sum("failures").alias("failures"),
                    count("slot").alias("new_slots"),
                )
                .filter(col("new_slots") > 0)
            )
            self._log.write(updated_df.sortWithinPartitions("started_at"), batch_id)

    def _is_near(self, buckets_df: DataFrame) -> Column:
        """Build a filter that uses Parquet statistics to skip sessions the batch cannot affect.

        It has one time range per year, so timestamps from a reset clock don't force a full scan.
        """
        gap = interval(self.gap)
        yearly_ranges_df = buckets_df.groupBy(year("started_at").alias("year")).agg(
            (F.min("started_at") - gap).alias("first"),
            (F.max("ended_at") + gap).alias("last"),
        )
        range_id = ntile(_MAX_PERIODS).over(
            Window.partitionBy(isnull("year")).orderBy("year")
        )
        time_ranges = yearly_ranges_df.withColumn("period", range_id).groupBy("period")
        time_ranges = time_ranges.agg(
            F.min("first").cast("string"), F.max("last").cast("string")
        )
        overlap_conditions = [
            (col("ended_at") >= lit(start_ts).cast("timestamp_ntz"))
            & (col("started_at") <= lit(end_ts).cast("timestamp_ntz"))
            for _, start_ts, end_ts in time_ranges.collect()
        ]
        return reduce(operator.or_, overlap_conditions, lit(False))
