"""Chip-level reports on test and retest history.

Wherever possible a chip's history is reduced with partial aggregation before the shuffle, so a
check unit with millions of tests shuffles at most one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    inline,
    lit,
    product,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from yieldlab.functions.arrays import ordered_pairs
from yieldlab.functions.metrics import percent, row_count
from yieldlab.functions.times import seconds_between, week_start
from yieldlab.operators.selection import ascending_nulls_last, filter_failed, drop_nulls
from yieldlab.operators.sequences import find_failure_runs
from yieldlab.schema import STANDARD_TESTS

_SERIES_KEYS = ("fab", "chip_id", "test_type")


def worst_chips_per_week(
    tests: DataFrame, min_failures: int = 3, top: int = 20
) -> DataFrame:
    """Return the ``top`` chips by failure count for each fab and week."""
    chip_failures = (
        drop_nulls(filter_failed(tests), "event_date")
        .groupBy("fab", week_start().alias("week_start"), "chip_id", "chip_type")
        .agg(
            row_count().alias("failure_count"),
            count_distinct("test_type").alias("failed_test_types"),
        )
        .filter(col("failure_count") >= min_failures)
    )
    rank_window = Window.partitionBy("fab", "week_start").orderBy(
        desc("failure_count"), *ascending_nulls_last("chip_id", "chip_type")
    )
    rank = row_number().over(rank_window).alias("place")
    return chip_failures.select(
        "fab", "week_start", rank, *chip_failures.columns[2:]
    ).filter(col("place") <= top)


def chip_first_pass_yield(tests: DataFrame) -> DataFrame:
    """Compute the percentage of chips that pass every test on the first attempt and after retests.

    The difference is the yield recovered by retesting. Failures take precedence on timestamp ties.
    """
    chip_verdicts = (
        _get_first_and_last_verdicts(tests, "fab", "chip_type", "chip_id")
        .groupBy("fab", "chip_type", "chip_id")
        .agg(
            bool_or("failed_first").alias("failed_first"),
            bool_or("failed_last").alias("failed_last"),
        )
    )
    first_pass = count_if(~col("failed_first"))
    final_pass = count_if(~col("failed_last"))
    return chip_verdicts.groupBy("fab", "chip_type").agg(
        row_count().alias("chips"),
        first_pass.alias("first_pass_chips"),
        final_pass.alias("final_pass_chips"),
        percent(first_pass, row_count()).alias("first_pass_pct"),
        percent(final_pass, row_count()).alias("final_pass_pct"),
    )


def chip_current_status(
    tests: DataFrame, required: Sequence[str] = STANDARD_TESTS
) -> DataFrame:
    """Classify each chip as failing, incomplete or good after all retests.

    A chip is failing if its latest attempt at any test failed, and otherwise incomplete if it lacks
    one of the ``required`` tests. Only a good chip is ready to ship.
    """
    failing_test_type = when(col("failed_last"), col("test_type"))
    missing_tests = array_except(lit(sorted(required)), collect_list("test_type"))
    status = (
        when(size("failing_tests") > 0, "failing")
        .when(size("missing_tests") > 0, "incomplete")
        .otherwise("good")
    )
    return (
        _get_first_and_last_verdicts(tests, "chip_id")
        .groupBy("chip_id")
        .agg(
            F.sum("tests").alias("tests"),
            F.max("last_tested_at").alias("last_tested_at"),
            sort_array(collect_list(failing_test_type)).alias("failing_tests"),
            missing_tests.alias("missing_tests"),
        )
        .withColumn("status", status)
    )


def retest_recovery(tests: DataFrame) -> DataFrame:
    """Summarize failures, retests, recoveries and mean time to retest per fab and test type."""
    # In a failure run, every attempt but the last is retested; the last is too if the run recovered.
    # A run's wait times therefore sum to the time from its start to its last attempt.
    recovered_count = count("recovered_at")
    retest_count = F.sum(col("attempts") - 1) + recovered_count
    wait_seconds = seconds_between(
        col("started_at"), coalesce("recovered_at", "ended_at")
    )
    return (
        find_failure_runs(_filter_with_verdict(tests), _SERIES_KEYS)
        .groupBy("fab", "test_type")
        .agg(
            F.sum("attempts").alias("failed_attempts"),
            retest_count.alias("retested"),
            recovered_count.alias("recovered"),
            try_divide(F.sum(wait_seconds).cast("double"), retest_count).alias(
                "mean_wait_seconds"
            ),
        )
    )


def failure_streaks(tests: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Find runs of at least ``min_attempts`` failures per chip and test type, with recovery times.

    A pass after a long streak suggests a marginal chip that was retested until it passed.
    """
    return find_failure_runs(_filter_with_verdict(tests), _SERIES_KEYS).filter(
        col("attempts") >= min_attempts
    )


def cofailing_test_pairs(tests: DataFrame) -> DataFrame:
    """Compute the lift for each pair of test types failing on the same chip, per fab.

    Chips are pre-aggregated by outcome pattern, so pairs are generated once per pattern.
    """
    pattern_counts = (
        drop_nulls(tests, "passed", "test_type")
        .groupBy("fab", "chip_id", "test_type")
        .agg(bool_or(~col("passed")).alias("failed"))
        .groupBy("fab", "chip_id")
        .agg(sort_array(collect_list(struct("test_type", "failed"))).alias("outcomes"))
        .groupBy("fab", "outcomes")
        .count()
    )

    def count_chips_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    marginal_product = col("failed_a").cast("double") * col("failed_b")
    return (
        pattern_counts.select("fab", "count", inline(ordered_pairs(col("outcomes"))))
        .groupBy(
            "fab",
            col("a.test_type").alias("test_a"),
            col("b.test_type").alias("test_b"),
        )
        .agg(
            F.sum("count").alias("chips"),
            count_chips_if(col("a.failed")).alias("failed_a"),
            count_chips_if(col("b.failed")).alias("failed_b"),
            count_chips_if(col("a.failed") & col("b.failed")).alias("failed_both"),
        )
        .withColumn(
            "lift",
            try_divide(
                col("failed_both").cast("double") * col("chips"), marginal_product
            ),
        )
    )


def chip_survival_curve(tests: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per fab of hours from a chip's first test to its first failure.

    A chip that never fails is censored at its last test.
    """
    first_failure_ts = F.min(_failure_time())
    duration = coalesce(first_failure_ts, F.max("event_ts")) - F.min("event_ts")
    chip_durations = (
        drop_nulls(tests, "event_ts")
        .groupBy("fab", "chip_id")
        .agg(
            floor(duration.cast("long") / 3600).alias("elapsed_hours"),
            first_failure_ts.isNotNull().alias("has_failed"),
        )
    )
    hourly_counts = chip_durations.groupBy("fab", "elapsed_hours").agg(
        count_if("has_failed").alias("failed"),
        count_if(~col("has_failed")).alias("censored"),
    )
    fab_window = Window.partitionBy("fab")
    at_risk = F.sum(col("failed") + col("censored")).over(
        fab_window.orderBy(desc("elapsed_hours"))
    )
    survival = product(1 - col("failed") / col("at_risk")).over(
        fab_window.orderBy("elapsed_hours")
    )
    return hourly_counts.select(
        "fab", "elapsed_hours", at_risk.alias("at_risk"), "failed", "censored"
    ).withColumn("survival", survival)


def _filter_with_verdict(tests: DataFrame) -> DataFrame:
    return drop_nulls(tests, "event_ts", "passed", "test_type")


def _failure_time() -> Column:
    return when(~col("passed"), col("event_ts"))


def _get_first_and_last_verdicts(tests: DataFrame, *chip_keys: str) -> DataFrame:
    """Flag failures at the earliest and latest timestamps of each chip and test type."""
    return (
        _filter_with_verdict(tests)
        .groupBy(*chip_keys, "test_type")
        .agg(
            row_count().alias("tests"),
            F.max("event_ts").alias("last_tested_at"),
            F.min(_failure_time()).eqNullSafe(F.min("event_ts")).alias("failed_first"),
            F.max(_failure_time()).eqNullSafe(F.max("event_ts")).alias("failed_last"),
        )
    )
