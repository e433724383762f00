"""Approximate reports from sketches and samples whose size does not scale with the test count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sha2,
    spark_partition_id,
    struct,
)

from yieldlab.functions.metrics import row_count
from yieldlab.functions.times import week_start
from yieldlab.operators.bloom import BloomTable
from yieldlab.operators.joins import join_null_safe
from yieldlab.operators.selection import drop_nulls, filter_finite_measurements

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14

# Frequent-item sketches are merged in this many tasks before the final merge.
_MERGE_TASKS = 256


def store_chip_sketches(tests: DataFrame, path: str) -> DataFrame:
    """Append a HyperLogLog sketch of chip IDs per fab and day, and return all stored sketches.

    Sketches are mergeable, so late-arriving tests can be appended by another call.
    """
    sketches = (
        drop_nulls(tests, "event_date")
        .groupBy("fab", "event_date")
        .agg(
            row_count().alias("tests"),
            hll_sketch_agg("chip_id", _HLL_BITS).alias("chips"),
        )
    )
    sketches.write.parquet(path, mode="append")
    return tests.sparkSession.read.schema(sketches.schema).parquet(path)


def approx_distinct_chips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct chips per fab by day, by week and overall from the daily sketches."""
    period_starts = {
        "day": col("event_date"),
        "week": week_start(),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("fab", "grain", "period_start")
        .agg(
            F.sum("tests").alias("tests"),
            hll_sketch_estimate(hll_union_agg("chips")).alias("chips_estimate"),
        )
    )


def approx_measurement_quantiles(
    tests: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per chip type and test type.

    Each estimate is an observed measurement, with no interpolation.
    """
    quantiles = percentile_approx(
        "measurement", [0.01, 0.5, 0.99], round(1 / rank_error)
    )
    return (
        filter_finite_measurements(tests)
        .groupBy("chip_type", "test_type")
        .agg(
            row_count().alias("tests"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p01", "p50", "p99"))
            ),
        )
    )


def approx_most_tested_chips(tests: DataFrame, one_in: int = 500) -> DataFrame:
    """Estimate which chips account for over ``1 / one_in`` of all tests, without shuffling by chip.

    A frequent-items sketch never undercounts, and at this size it overcounts by less than half
    the threshold.
    """
    max_items_tracked = lit(8 * one_in)
    sketch = call_function("approx_top_k_accumulate", col("chip_id"), max_items_tracked)
    partial_sketches = (
        tests.withColumn("task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("task")
        .agg(row_count().alias("tests"), sketch.alias("sketch"))
    )
    # Group by a constant so empty input returns no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("tests").alias("all_tests"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    frequent_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * one_in)
    )
    return (
        merged_sketch.select(inline(frequent_items), "all_tests")
        .toDF("chip_id", "tests_estimate", "all_tests")
        .filter(col("tests_estimate") * one_in > col("all_tests"))
    )


def screen_resends(resends: DataFrame, known_ids: BloomTable) -> DataFrame:
    """Count resends per event ID and flag IDs that may be in the ``known_ids`` Bloom filter.

    Unflagged IDs are guaranteed to be new.
    """
    resend_counts = (
        drop_nulls(resends, "event_id")
        .groupBy("event_id")
        .agg(count_distinct("resend_id").alias("resends"))
    )
    return known_ids.screen(resend_counts, "event_id", "maybe_known")


def stratified_audit_sample(
    tests: DataFrame, size: int = 50, seed: str = "audit"
) -> DataFrame:
    """Sample up to ``size`` event IDs per fab, chip type and verdict, with sampling weights.

    IDs are ranked by the SHA-256 hash of ``seed:event_id``, so the sample is reproducible.
    """
    stratum_keys = ("fab", "chip_type", "passed")
    population = tests.select(*stratum_keys, "event_id").distinct()
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        row_count().alias("stratum_size")
    )
    sort_hash = sha2(concat(lit(f"{seed}:"), "event_id"), 256)
    # Spark pushes the row_number limit down to each task, before the shuffle by stratum.
    rank = (
        row_number()
        .over(Window.partitionBy(*stratum_keys).orderBy(sort_hash))
        .alias("draw_no")
    )
    sample = population.select(*stratum_keys, rank, "event_id").filter(
        col("draw_no") <= size
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return join_null_safe(sample, stratum_sizes, stratum_keys).withColumn(
        "weight", weight
    )
