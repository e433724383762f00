"""End-to-end pipelines from raw files to a saved summary or the gold table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldlab.plans.curation import LoadCounts, Loader, reload_all
from yieldlab.plans.gold import GOLD_TABLE, build_gold
from yieldlab.reports import yields
from yieldlab.sources.batch_log import BatchLog
from yieldlab.sources.catalog import create_database, register
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.literals import create_literal_df
from yieldlab.sources.results import SavedResult, run_sql, save_result

log = logging.getLogger(__name__)

Result = TypeVar("Result")

CURATED_TABLE = "chip_tests"

# Use integer division for exact half-up rounding of the percentage.
YIELD_BY_FAB = f"""
    SELECT fab,
           count(*) AS total,
           ((20000 * count_if(passed) + count(*)) div (2 * count(*))) / 100 AS yield_pct
    FROM {CURATED_TABLE}
    GROUP BY fab
    ORDER BY yield_pct, fab
"""

_RUN_SCHEMA = "run_date date, status string, input_files long, result_id string"

STANDARD_REPORTS = (
    yields.yield_by_fab_chip,
    yields.daily_yield_trend,
    yields.repeat_failure_chips,
    yields.test_type_profile,
)


@dataclass(frozen=True)
class DailyLoad:
    counts: LoadCounts
    summary: SavedResult


@dataclass(frozen=True)
class Rebuild:
    counts: LoadCounts
    reports: dict[str, SavedResult]
    gold: DataFrame


@dataclass(frozen=True)
class RunHistory:
    """Audit log with one record per daily run. ``result_id`` identifies the run's saved summary."""

    spark: SparkSession
    path: str

    def recorded(
        self, run_date: date, landing: LandingZone, job: Callable[[], DailyLoad]
    ) -> DailyLoad:
        """Run a daily job and record its status. Failures are recorded and then re-raised."""
        try:
            result = job()
        except Exception:
            self._write(run_date, "failed", landing.count_files(), None)
            raise
        self._write(
            run_date, "succeeded", result.counts.files, result.summary.result_id
        )
        return result

    def read(self) -> DataFrame:
        """Return all runs, oldest first."""
        return self._log.read().orderBy("batch").drop("batch")

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.path, _RUN_SCHEMA)

    def _write(self, *record: object) -> None:
        df = create_literal_df(self.spark, [record], StructType.fromDDL(_RUN_SCHEMA))
        self._log.write(df, self._log.next_batch())


def summarize_fabs(
    spark: SparkSession, database: str, results_path: str
) -> SavedResult:
    """Save the yield per fab of a database's curated table, and return it by ascending yield."""
    result = run_sql(spark, YIELD_BY_FAB, database, results_path)
    return replace(result, rows=result.rows.orderBy("yield_pct", "fab"))


def daily_load(
    landing: LandingZone, loader: Loader, database: str, results_path: str
) -> DailyLoad:
    """Reload the curated table, update the catalog, then save the yield per fab."""
    with loader.curated.folder.quick_listing():
        counts, _ = _reload_and_register(landing, loader, database)
        return DailyLoad(counts, summarize_fabs(landing.spark, database, results_path))


def rebuild(
    landing: LandingZone,
    loader: Loader,
    database: str,
    gold_path: str,
    results_path: str,
) -> Rebuild:
    """Reload the curated table, save the standard reports and replace the gold table."""
    with loader.curated.folder.quick_listing():
        counts, tests = _reload_and_register(landing, loader, database)
        reports = {
            report.__name__: save_result(report(tests), results_path, report.__name__)
            for report in STANDARD_REPORTS
        }
        gold = build_gold(tests, f"{database}.{GOLD_TABLE}", gold_path, replace=True)
    return Rebuild(counts, reports, gold)


def with_retries(
    job: Callable[[], Result], retries: int = 1, pause_seconds: float = 0
) -> Result:
    """Run a job, retrying from the start up to ``retries`` times. The final failure propagates.

    Retrying a full load produces the same curated table, but appends duplicate dead letters.
    """
    for attempt in range(1, retries + 1):
        try:
            return job()
        except Exception as error:
            log.error("Attempt %d of %d failed: %s", attempt, retries + 1, error)
            time.sleep(pause_seconds)
    return job()


def _reload_and_register(
    landing: LandingZone, loader: Loader, database: str
) -> tuple[LoadCounts, DataFrame]:
    counts = reload_all(landing, loader)
    create_database(landing.spark, database)
    return counts, register(loader.curated, f"{database}.{CURATED_TABLE}")
