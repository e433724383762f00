"""Integrity checks on the curated tests for issues that validation does not cover."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    min_by,
    struct,
    substring_index,
    unix_date,
)

from yieldlab.functions.metrics import pass_count, percent, row_count, yield_pct
from yieldlab.functions.times import landing_date, seconds_between, time_bucket
from yieldlab.operators.selection import drop_nulls
from yieldlab.schema import RAW_COLUMNS

# Ties on landing date are broken by these columns, ascending with nulls last.
_TIE_BREAK_COLUMNS = (
    "measurement",
    "passed",
    "timestamp",
    "chip_id",
    "chip_type",
    "fab",
    "test_type",
    "operator_id",
)


def dedup_events(tests: DataFrame) -> DataFrame:
    """Deduplicate by event ID, keeping the latest delivery and adding a delivery count.

    The curated table retains redeliveries, which are double-counted in every yield metric.
    """
    sort_keys = [(-unix_date(landing_date())).alias("age")]
    for field in _TIE_BREAK_COLUMNS:
        sort_keys += [isnull(field).alias(f"no_{field}"), col(field)]
    latest_record = F.min(struct(*sort_keys, "year", "month", "day"))
    return (
        tests.groupBy("event_id")
        .agg(latest_record.alias("kept"), row_count().alias("deliveries"))
        .select("event_id", "kept.*", "deliveries")
        .select(*RAW_COLUMNS, "deliveries")
    )


def chip_identity_conflicts(tests: DataFrame) -> DataFrame:
    """Find chip IDs seen at multiple fabs or with a chip type that does not match the ID prefix.

    Check units are expected at multiple fabs; any other chip reported is probably mislabelled.
    """
    is_type_mismatch = col("chip_type") != substring_index("chip_id", "-", 1)
    chip_fab_counts = tests.groupBy("chip_id", "fab").agg(
        row_count().alias("tests"), count_if(is_type_mismatch).alias("wrong_type_tests")
    )
    return (
        chip_fab_counts.groupBy("chip_id")
        .agg(
            F.sum("tests").alias("tests"),
            F.sum("wrong_type_tests").alias("wrong_type_tests"),
            row_count().alias("fabs"),
            min_by("fab", struct(-col("tests"), "fab")).alias("main_fab"),
            (F.sum("tests") - F.max("tests")).alias("other_fab_tests"),
        )
        .filter((col("wrong_type_tests") > 0) | (col("fabs") > 1))
    )


def unchecked_defects(tests: DataFrame, families: DataFrame) -> DataFrame:
    """Report null verdicts, test types and dates, and missing lookup rows, per fab and chip type.

    ``decided_yield_pct`` is the yield excluding tests with a null verdict.
    """
    group_stats = tests.groupBy("fab", "chip_type").agg(
        row_count().alias("total_tests"),
        count_if(isnull("passed")).alias("no_verdict"),
        count_if(isnull("test_type")).alias("no_test_type"),
        count_if(isnull("event_date")).alias("undated"),
        yield_pct().alias("yield_pct"),
        percent(pass_count(), count("passed")).alias("decided_yield_pct"),
    )
    known_chip_types = families.select(
        "chip_type", lit(True).alias("in_lookup")
    ).distinct()
    return (
        group_stats.join(known_chip_types, "chip_type", "left")
        .fillna({"in_lookup": False})
        .select("fab", "chip_type", "in_lookup", *group_stats.columns[2:])
    )


def fab_silence_gaps(
    tests: DataFrame, longer_than: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find gaps in each fab's test events, which indicate outages or lost uploads.

    A qualifying gap cannot fit inside a time bucket of width ``longer_than``, so the window only
    needs each bucket's first and last timestamps.
    """
    buckets = (
        drop_nulls(tests, "event_ts")
        .groupBy("fab", time_bucket(col("event_ts"), longer_than).alias("slot"))
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    )
    previous_ts = lag("last").over(Window.partitionBy("fab").orderBy("slot"))
    gap_seconds = seconds_between(col("gap_start"), col("gap_end")).cast("double")
    return (
        buckets.select(
            "fab", previous_ts.alias("gap_start"), col("first").alias("gap_end")
        )
        .withColumn("gap_seconds", gap_seconds)
        .filter(col("gap_seconds") > longer_than.total_seconds())
    )
