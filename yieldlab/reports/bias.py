"""Reports that check whether yield gaps between fabs are real or caused by measurement bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, try_divide

from yieldlab.functions.metrics import pass_count, percent, row_count
from yieldlab.operators.selection import drop_nulls, filter_finite_measurements
from yieldlab.operators.validation import AllowedValues, Rules, is_valid, one_of


def check_unit_offsets(tests: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute each fab's measurement offset from the other fabs on the same chips, per test type.

    A check unit is a chip with at least ``min_readings`` readings of a test type at each of two or
    more fabs, so any offset is due to the testers rather than the chip. Units are weighted equally.
    """
    unit_window = Window.partitionBy("chip_id", "test_type")
    fab_mean = col("level")
    other_fabs_mean = try_divide(
        F.sum(fab_mean).over(unit_window) - fab_mean, row_count().over(unit_window) - 1
    )
    return (
        drop_nulls(filter_finite_measurements(tests), "test_type")
        .groupBy("chip_id", "test_type", "fab")
        .agg(row_count().alias("readings"), avg("measurement").alias("level"))
        .filter(col("readings") >= min_readings)
        .withColumn("elsewhere", other_fabs_mean)
        .filter(isnotnull("elsewhere"))
        .groupBy("fab", "test_type")
        .agg(
            row_count().alias("units"),
            F.sum("readings").alias("readings"),
            avg(fab_mean - col("elsewhere")).alias("reading_offset"),
            (100 * try_divide(F.sum(fab_mean), F.sum("elsewhere")) - 100).alias(
                "offset_pct"
            ),
        )
    )


def chip_weighted_yield(tests: DataFrame) -> DataFrame:
    """Compare each fab's reported yield with its yield when all chips are weighted equally.

    Reported yield is computed per test, so retests of bad chips lower it and check units, which
    nearly always pass, raise it. ``top_chip_pct`` is the most tested chip's share of the tests.
    """
    chip_counts = tests.groupBy("fab", "chip_id").agg(
        row_count().alias("tests"), pass_count().alias("passes")
    )
    return chip_counts.groupBy("fab").agg(
        row_count().alias("chips"),
        F.sum("tests").alias("tests"),
        percent(F.max("tests"), F.sum("tests")).alias("top_chip_pct"),
        percent(F.sum("passes"), F.sum("tests")).alias("yield_pct"),
        avg(100.0 * col("passes") / col("tests")).alias("chip_weighted_pct"),
    )


def reject_yield_bias(raw: DataFrame, rules: Rules, fabs: AllowedValues) -> DataFrame:
    """Compute each fab's yield over its valid rows, rejected rows and all rows.

    If failing tests are rejected more often, for example because a dead chip produces no reading,
    validation inflates the fab's yield.
    """
    valid, passed = col("valid"), col("passed")
    valid_count = count_if(valid)
    rejected_count = count_if(~valid)
    return (
        raw.filter(one_of("fab", fabs))
        .withColumn("valid", is_valid(rules))
        .groupBy("fab")
        .agg(
            valid_count.alias("valid_rows"),
            rejected_count.alias("rejected_rows"),
            percent(count_if(valid & passed), valid_count).alias("valid_yield_pct"),
            percent(count_if(~valid & passed), rejected_count).alias(
                "rejected_yield_pct"
            ),
            percent(pass_count(), row_count()).alias("raw_yield_pct"),
        )
    )
