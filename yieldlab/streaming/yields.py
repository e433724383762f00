"""Streaming jobs that maintain yield metrics. Their state is a few counters per day or hour."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from yieldlab.functions.metrics import pass_count, row_count, yield_pct
from yieldlab.operators.enrichment import with_family
from yieldlab.reports.yields import aggregate_daily_metrics
from yieldlab.sources.batch_log import BatchLog, keep_latest_by
from yieldlab.sources.partitioned import PartitionedTable
from yieldlab.streaming.runner import Runner

_ALERT_SCHEMA = "fab string, window_start timestamp_ntz, tests long, yield_pct double, alert boolean"


def start_gold_upsert(
    tests: DataFrame, families: DataFrame, gold: PartitionedTable, runner: Runner
) -> StreamingQuery:
    """Upsert each micro-batch's updated aggregates into the gold table, including earlier dates."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = with_family(batch_df, families).select(*gold.schema.names)
        gold.upsert(updates_df, ["fab", "chip_type", "event_date"])

    return runner.start(
        aggregate_daily_metrics(tests, "fab", "chip_type"), upsert_batch
    )


@dataclass(frozen=True)
class YieldAlerts:
    """Computes each fab's yield over a window that slides hourly and flags low-yield windows."""

    spark: SparkSession
    path: str
    window_hours: int = 6
    min_tests: int = 10
    min_yield_pct: int = 80

    def start(self, tests: DataFrame, runner: Runner) -> StreamingQuery:
        is_low_yield = pass_count() * 100 < row_count() * self.min_yield_pct
        window_metrics_df = (
            tests.groupBy(
                "fab", window("event_ts", f"{self.window_hours} hours", "1 hour")
            )
            .agg(
                row_count().alias("tests"),
                yield_pct().alias("yield_pct"),
                ((row_count() >= self.min_tests) & is_low_yield).alias("alert"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return runner.start(window_metrics_df, self._log.write)

    def read(self) -> DataFrame:
        """Return the latest metrics for each fab and window."""
        return self._log.current()

    @property
    def _log(self) -> BatchLog:
        return BatchLog(
            self.spark,
            self.path,
            _ALERT_SCHEMA,
            keep_latest_by(["fab", "window_start"]),
        )
