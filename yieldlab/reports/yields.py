"""Standard yield reports. Each is a single aggregation over curated tests.

Yield is the percentage of tests that pass. A test with a null result counts toward the total, so
it lowers yield without counting as a failure. Use ``yieldlab.plans.reporting.run_report`` to run
any of these reports by name on a stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from yieldlab.functions.metrics import (
    failure_count,
    pass_count,
    rounded_mean,
    rounded_stddev,
    row_count,
    yield_pct,
)
from yieldlab.operators.selection import ascending_nulls_last, filter_failed
from yieldlab.schema import GOLD_SCHEMA


def yield_by_fab_chip(tests: DataFrame) -> DataFrame:
    """Compute passes, failures and yield per fab and chip type, lowest yield first."""
    return (
        tests.groupBy("fab", "chip_type")
        .agg(
            row_count().alias("total_tests"),
            pass_count().alias("passes"),
            failure_count().alias("failures"),
            yield_pct().alias("yield_pct"),
        )
        .orderBy(*ascending_nulls_last("yield_pct", "fab", "chip_type"))
    )


def daily_yield_trend(tests: DataFrame) -> DataFrame:
    """Compute yield per day and fab, ordered by date with null dates last."""
    return (
        tests.groupBy("event_date", "fab")
        .agg(row_count().alias("tests"), yield_pct().alias("yield_pct"))
        .orderBy(*ascending_nulls_last("event_date", "fab"))
    )


def chips_failing_often(tests: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return chips with at least ``min_failures`` failed tests at a single fab."""
    return (
        filter_failed(tests)
        .groupBy("chip_id", "chip_type", "fab")
        .agg(row_count().alias("failure_count"))
        .filter(col("failure_count") >= min_failures)
    )


def repeat_failure_chips(
    tests: DataFrame, min_failures: int = 3, top: int = 20
) -> DataFrame:
    """Return the ``top`` chips by failure count at a single fab."""
    return (
        chips_failing_often(tests, min_failures)
        .orderBy(
            desc("failure_count"), *ascending_nulls_last("chip_id", "chip_type", "fab")
        )
        .limit(top)
    )


def test_type_profile(tests: DataFrame) -> DataFrame:
    """Compute failures and measurement statistics per test type and fab, most failures first."""
    return (
        tests.groupBy("test_type", "fab")
        .agg(
            row_count().alias("total"),
            failure_count().alias("failures"),
            rounded_mean(col("measurement")).alias("avg_measurement"),
            rounded_stddev(col("measurement")).alias("stddev_measurement"),
        )
        .orderBy(desc("failures"), *ascending_nulls_last("test_type", "fab"))
    )


def aggregate_daily_metrics(tests: DataFrame, *keys: str) -> DataFrame:
    """Compute test count, yield and mean measurement per day and ``keys``. Supports streaming."""
    return tests.groupBy(*keys, "event_date").agg(
        row_count().alias("total_tests"),
        yield_pct().alias("yield_pct"),
        rounded_mean(col("measurement")).alias("avg_measurement"),
    )


def daily_yield_summary(tests: DataFrame) -> DataFrame:
    """Build the gold table rows. The mean covers all test types, regardless of their units."""
    return aggregate_daily_metrics(tests, "fab", "chip_type", "family").select(
        *GOLD_SCHEMA.names
    )
