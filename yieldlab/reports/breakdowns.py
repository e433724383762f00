"""Yield loss breakdowns by fab, product, test type and operator."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from yieldlab.functions.metrics import failure_count, pass_count, percent, row_count
from yieldlab.functions.times import week_start
from yieldlab.operators.joins import join_null_safe
from yieldlab.operators.selection import ascending_nulls_last, filter_failed, drop_nulls

_CUBE_DIMENSIONS = ("fab", "family", "test_type", "week_start")


def yield_dashboard_cube(tests: DataFrame) -> DataFrame:
    """Build a cube of tests, failures, distinct chips and yield by fab, family, test type and week.

    ``rolled_up`` is a grouping ID bitmask: 8, 4, 2 and 1 mark those dimensions as rolled up, in
    that order.

    A native cube with an exact distinct count would shuffle every test 16 times. Most chips share
    their set of cube cells with many others, so chips are pre-aggregated by cell set and only
    those sets are rolled up.
    """
    tests = tests.withColumn("week_start", week_start())
    totals = tests.groupBy(*_CUBE_DIMENSIONS).agg(
        row_count().alias("total_tests"),
        pass_count().alias("passes"),
        failure_count().alias("failures"),
    )
    totals = totals.withColumn("cells", array(struct(*_CUBE_DIMENSIONS))).drop(
        *_CUBE_DIMENSIONS
    )
    cell_set_counts = (
        tests.groupBy("chip_id")
        .agg(sort_array(collect_set(struct(*_CUBE_DIMENSIONS))).alias("cells"))
        .groupBy("cells")
        .agg(row_count().alias("chips"))
    )

    def roll_up_cell(cell: Column) -> Column:
        bits = dict(zip(_CUBE_DIMENSIONS, (8, 4, 2, 1)))
        is_grouped = {
            dim: col("rolled_up").bitwiseAND(bit) == 0 for dim, bit in bits.items()
        }
        return struct(
            *(when(is_grouped[dim], cell[dim]).alias(dim) for dim in _CUBE_DIMENSIONS)
        )

    return (
        cell_set_counts.unionByName(totals, allowMissingColumns=True)
        .withColumn("rolled_up", explode(sequence(lit(0), lit(15))))
        .select("*", inline(array_distinct(transform("cells", roll_up_cell))))
        .groupBy("rolled_up", *_CUBE_DIMENSIONS)
        .agg(
            F.sum("total_tests").alias("total_tests"),
            F.sum("failures").alias("failures"),
            F.sum("chips").alias("chips"),
            percent(F.sum("passes"), F.sum("total_tests")).alias("yield_pct"),
        )
    )


def fab_yield_gap(tests: DataFrame) -> DataFrame:
    """Run a two-proportion z-test of each fab's yield against all other fabs, per chip type.

    Comparing within a chip type controls for differences in product mix between fabs.
    """
    window = Window.partitionBy("chip_type")
    fab_tests = col("tests")
    fab_passes = col("passes")
    total_tests = F.sum(fab_tests).over(window)
    total_passes = F.sum(fab_passes).over(window)
    other_tests = total_tests - fab_tests
    yield_gap = fab_passes / fab_tests - try_divide(
        total_passes - fab_passes, other_tests
    )
    pooled_yield = total_passes / total_tests
    std_error = sqrt(
        pooled_yield
        * (1 - pooled_yield)
        * (1 / fab_tests + try_divide(lit(1), other_tests))
    )
    return (
        tests.groupBy("chip_type", "fab")
        .agg(row_count().alias("tests"), pass_count().alias("passes"))
        .select(
            "chip_type",
            "fab",
            "tests",
            other_tests.alias("other_tests"),
            (100 * yield_gap).alias("gap_points"),
            try_divide(yield_gap, std_error).alias("z_score"),
        )
    )


def failure_pareto(tests: DataFrame, vital_pct: int = 80) -> DataFrame:
    """Rank (chip type, test type) pairs by failure count within each fab.

    ``is_vital`` flags the top pairs that account for ``vital_pct`` percent of the fab's failures.
    """
    fab_window = Window.partitionBy("fab")
    rank_window = fab_window.orderBy(
        desc("failures"), *ascending_nulls_last("chip_type", "test_type")
    )
    failures = col("failures")
    total = F.sum(failures).over(fab_window)
    running_total = F.sum(failures).over(rank_window)
    return (
        filter_failed(tests)
        .groupBy("fab", "chip_type", "test_type")
        .agg(row_count().alias("failures"))
        .select(
            "*",
            row_number().over(rank_window).alias("place"),
            (100.0 * failures / total).alias("share_pct"),
            (100.0 * running_total / total).alias("cumulative_pct"),
            ((running_total - failures) * 100 < total * vital_pct).alias("is_vital"),
        )
    )


def aggregate_operator_counts(tests: DataFrame) -> DataFrame:
    """Count tests and failures per fab, chip type, test type and operator, skipping null verdicts."""
    return (
        drop_nulls(tests, "passed")
        .groupBy("fab", "chip_type", "test_type", "operator_id")
        .agg(row_count().alias("tests"), failure_count().alias("failures"))
    )


def operator_failure_excess(tests: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compare each operator's observed failures with the expected count for their test mix.

    Expected failures use the baseline failure rate of each fab, chip type and test type. An
    operator is flagged when the excess is more than ``sigmas`` Poisson standard deviations.
    """
    baseline_keys = ("fab", "chip_type", "test_type")
    operator_counts = aggregate_operator_counts(tests)
    baseline_rates = operator_counts.groupBy(*baseline_keys).agg(
        (F.sum("failures") / F.sum("tests")).alias("usual_share")
    )
    failures = col("failures")
    expected = col("expected_failures")
    return (
        join_null_safe(operator_counts, baseline_rates, baseline_keys)
        .groupBy("operator_id")
        .agg(
            F.sum("tests").alias("tests"),
            F.sum("failures").alias("failures"),
            F.sum(col("tests") * col("usual_share")).alias("expected_failures"),
        )
        .withColumns(
            {
                "failure_ratio": try_divide(failures, expected),
                "flagged": failures > expected + sigmas * sqrt(expected),
            }
        )
    )
