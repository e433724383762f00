"""Exact measurement statistics. All reports exclude NaN and infinite readings."""

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    covar_pop,
    date_add,
    get,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from yieldlab.functions.arrays import ordered_pairs
from yieldlab.functions.metrics import (
    failure_count,
    row_count,
    stable_mean,
    scale_factor,
)
from yieldlab.functions.times import week_start
from yieldlab.operators.lookups import join_lookup
from yieldlab.operators.ordered import exact_quantiles, running_totals, value_counts
from yieldlab.operators.selection import drop_nulls, filter_finite_measurements
from yieldlab.sources.scratch import materialize

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def measurement_quantiles(tests: DataFrame) -> DataFrame:
    """Compute the five-number summary of measurements per test type, fab and verdict.

    Where the interquartile ranges of passes and failures overlap, the reading alone does not
    determine the verdict.
    """
    keys = ("test_type", "fab", "passed")
    counts = value_counts(filter_finite_measurements(tests), keys, col("measurement"))
    quantiles = {"lowest": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "highest": 1.0}
    return exact_quantiles(counts, keys, quantiles).withColumnRenamed("size", "tests")


def measurement_histogram(tests: DataFrame, bins: int = 50) -> DataFrame:
    """Count tests and failures per fab in equal-width bins spanning each test type's range.

    Readings are rounded to integer thousandths so that values on a bin edge are binned exactly.
    """
    reading_counts = materialize(
        drop_nulls(filter_finite_measurements(tests), "test_type")
        .groupBy("test_type", "fab", "measurement")
        .agg(row_count().alias("tests"), failure_count().alias("failures"))
    )

    @pandas_udf("first_readings array<double>, starts array<double>")
    def compute_bin_edges(min_values: pd.Series, max_values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _compute_equal_width_bins(*bounds, bins)
                for bounds in zip(min_values, max_values)
            ]
        )

    edges = compute_bin_edges(F.min("measurement"), F.max("measurement")).alias("bins")
    binned = join_lookup(
        reading_counts, reading_counts.groupBy("test_type").agg(edges), ["test_type"]
    )
    bin_no = size(
        F.filter(
            "bins.first_readings", lambda threshold: threshold <= col("measurement")
        )
    )
    return (
        binned.withColumn("bin_no", bin_no)
        .groupBy(
            "test_type",
            "fab",
            "bin_no",
            get("bins.starts", "bin_no").alias("bin_start"),
        )
        .agg(F.sum("tests").alias("tests"), F.sum("failures").alias("failures"))
    )


def measurement_outliers(tests: DataFrame, min_score: float = 6.0) -> DataFrame:
    """Find passing tests whose measurement is an outlier for their chip type and test type.

    The score is a robust z-score based on the median and the median absolute deviation.
    """
    keys = ["chip_type", "test_type"]
    quantiles = {"median": 0.5}
    readings = drop_nulls(filter_finite_measurements(tests), *keys)
    counts = materialize(value_counts(readings, keys, col("measurement")))
    medians = exact_quantiles(counts, keys, quantiles).select(
        *keys, col("median").alias("center")
    )
    deviations = (
        join_lookup(counts, medians, keys)
        .groupBy(*keys, "center", F.abs(col("value") - col("center")).alias("value"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    robust_stats = exact_quantiles(deviations, [*keys, "center"], quantiles).select(
        *keys, "center", (col("median") * _MAD_TO_SIGMA).alias("spread")
    )
    score = try_divide(col("measurement") - col("center"), col("spread"))
    output_columns = (
        "event_id",
        "chip_id",
        "chip_type",
        "fab",
        "test_type",
        "measurement",
    )
    return (
        join_lookup(readings.where("passed"), robust_stats, keys)
        .select(*output_columns, "center", "spread", score.alias("score"))
        .where(F.abs("score") > min_score)
    )


def measurement_drift(tests: DataFrame) -> DataFrame:
    """Compute weekly means and week-over-week Kolmogorov-Smirnov distance per fab and test type."""
    keys = ("fab", "test_type", "week_start")
    readings = drop_nulls(filter_finite_measurements(tests), "test_type", "event_date")
    weekly_readings = readings.withColumn("week_start", week_start())
    occurrences = col("occurrences")
    zero = lit(0).cast("long")

    def build_week_counts(week: Column, current: Column, previous: Column) -> Column:
        return struct(
            week.alias("week_start"), current.alias("now"), previous.alias("earlier")
        )

    # Each reading counts toward its own week and toward the next week's baseline.
    week_counts = array(
        build_week_counts(col("week_start"), occurrences, zero),
        build_week_counts(date_add("week_start", 7), zero, occurrences),
    )
    paired_counts = (
        value_counts(weekly_readings, keys, col("measurement"))
        .select("fab", "test_type", "value", inline(week_counts))
        .groupBy(*keys, "value")
        .agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    )
    has_both_weeks = (col("now_total") > 0) & (col("earlier_total") > 0)

    def normalize(count_col: str, period: str) -> Column:
        return col(count_col) / col(f"{period}_total")

    cdf_distance = F.abs(
        normalize("now_so_far", "now") - normalize("earlier_so_far", "earlier")
    )
    return (
        running_totals(paired_counts, keys, "value", ["now", "earlier"], has_both_weeks)
        .groupBy(*keys)
        .agg(
            F.sum("now").alias("tests"),
            F.sum("earlier").alias("previous_tests"),
            F.sum(col("value") * normalize("now", "now")).alias("mean_value"),
            F.sum(col("value") * normalize("earlier", "earlier")).alias(
                "previous_mean"
            ),
            F.max(cdf_distance).alias("ks_distance"),
        )
    )


def measurement_correlation(tests: DataFrame, min_chips: int = 3) -> DataFrame:
    """Compute the Pearson correlation of each pair of test types across a fab's chips.

    Each chip contributes its mean reading per test type, regardless of how often it was tested.
    """
    chip_means = materialize(
        drop_nulls(filter_finite_measurements(tests), "test_type")
        .groupBy("fab", "chip_id", "test_type")
        .agg(stable_mean(col("measurement")).alias("value"))
        .groupBy("fab", "chip_id")
        .agg(sort_array(collect_list(struct("test_type", "value"))).alias("values"))
    )
    keys = ["fab", "test_a", "test_b"]
    pairs = chip_means.select("fab", inline(ordered_pairs(col("values")))).selectExpr(
        "fab",
        "a.test_type AS test_a",
        "b.test_type AS test_b",
        "a.value AS a",
        "b.value AS b",
    )
    scale_factors = pairs.groupBy(*keys).agg(
        *(scale_factor(col(side)).alias(f"unit_{side}") for side in "ab")
    )
    a = col("a") / col("unit_a")
    b = col("b") / col("unit_b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        join_lookup(pairs, scale_factors, keys)
        .groupBy(*keys)
        .agg(
            row_count().alias("chips"),
            when(both_vary, correlation).alias("correlation"),
        )
        .where(col("chips") >= min_chips)
    )


def _compute_equal_width_bins(
    min_value: float, max_value: float, bins: int
) -> tuple[list[float], list[float]]:
    """Return bin thresholds and bin starts, computed with exact rational arithmetic.

    A threshold is the smallest reading that rounds into its bin. The first bin has no threshold.
    """

    def to_thousandths(reading: float) -> int:
        return math.floor(Fraction(repr(reading)) * 1000 + Fraction(1, 2))

    def get_rounding_threshold(target: int) -> float:
        nearest = float(Fraction(2 * target - 1, 2000))
        return (
            nearest
            if to_thousandths(nearest) >= target
            else math.nextafter(nearest, math.inf)
        )

    scaled_min = to_thousandths(min_value)
    bin_starts = [
        scaled_min + Fraction(n * (to_thousandths(max_value) - scaled_min + 1), bins)
        for n in range(bins)
    ]
    thresholds = [get_rounding_threshold(math.ceil(start)) for start in bin_starts[1:]]
    return thresholds, [float(start / 1000) for start in bin_starts]
