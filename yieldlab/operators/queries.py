"""Diagnostic queries that run individual load and report steps on a dataset directory.

Use them to debug a metric that looks wrong, for example by finding malformed ids, unparseable
timestamp formats or chip types missing from the lookup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    left,
    lit,
    translate,
    trim,
    when,
)

from yieldlab.functions import metrics
from yieldlab.functions.metrics import row_count
from yieldlab.functions.times import date_partition_columns, format_iso_seconds
from yieldlab.operators import validation
from yieldlab.operators.enrichment import with_event_time, with_family
from yieldlab.operators.selection import ascending_nulls_last, filter_failed, drop_nulls
from yieldlab.reports import yields
from yieldlab.sources.dataset import Dataset


def required_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, non-null event ids and non-null measurements per raw fab name."""
    non_null_counts = [
        count_if(validation.not_null(field)).alias(f"with_{field}")
        for field in ("event_id", "measurement")
    ]
    raw = Dataset(spark, data_dir).raw_tests()
    return raw.groupBy("fab").agg(row_count().alias("raw_rows"), *non_null_counts)


def malformed_chip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows for each chip id that fails the format check."""
    rule = validation.matches("chip_id", validation.CHIP_ID_PATTERN)
    rejected = (
        Dataset(spark, data_dir).raw_tests().filter(validation.violates_rule(rule))
    )
    return rejected.groupBy("chip_id").agg(row_count().alias("raw_rows"))


def negative_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each negative measurement per test type; a recurring value is a sensor error code."""
    rejected = (
        Dataset(spark, data_dir)
        .raw_tests()
        .filter(~validation.at_least("measurement", 0))
    )
    return rejected.groupBy("test_type", "measurement").agg(
        row_count().alias("raw_rows")
    )


def fab_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per fab name and flag whether each name is approved."""
    dataset = Dataset(spark, data_dir)
    is_approved = ~validation.violates_rule(
        validation.one_of("fab", dataset.approved_fabs)
    )
    fab_counts = dataset.raw_tests().groupBy("fab").agg(row_count().alias("raw_rows"))
    return fab_counts.withColumn("approved", is_approved)


def accepted_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tests that pass validation, including duplicates."""
    return Dataset(spark, data_dir).valid_tests()


def rejected_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw tests that fail validation."""
    dataset = Dataset(spark, data_dir)
    return validation.filter_rejected_rows(dataset.raw_tests(), dataset.rules)


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation counts that a full load of the raw tests would report."""
    dataset = Dataset(spark, data_dir)
    return validation.summarize_validation_counts(
        validation.count_validation_outcomes(dataset.raw_tests(), dataset.rules)
    )


def family_of_each_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid tests with their family and launch year, null for unmatched chip types."""
    dataset = Dataset(spark, data_dir)
    return with_family(dataset.valid_tests(), dataset.families())


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid tests per chip type and left join the family lookup."""
    dataset = Dataset(spark, data_dir)
    type_counts = (
        dataset.valid_tests().groupBy("chip_type").agg(row_count().alias("tests"))
    )
    return with_family(type_counts, dataset.families())


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid test's raw timestamp with the parsed UTC timestamp and date."""
    tests = Dataset(spark, data_dir).timed_tests()
    return tests.select("event_id", "timestamp", "event_ts", "event_date")


def timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw timestamp formats (digits masked as 9), counting total and parseable rows."""
    format_mask = translate("timestamp", "012345678", "9" * 9).alias("shape")
    return (
        with_event_time(Dataset(spark, data_dir).raw_tests())
        .groupBy(format_mask)
        .agg(
            row_count().alias("raw_rows"),
            count("event_ts").alias("readable_rows"),
            F.min("event_ts").alias("earliest"),
            F.max("event_ts").alias("latest"),
        )
    )


def dates_moved_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid tests whose UTC date differs from the date in their raw timestamp."""
    raw_date = left(trim("timestamp"), lit(10))
    return event_times(spark, data_dir).filter(
        col("event_date").cast("string") != raw_date
    )


def journal_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal record's timestamp with the string written for it during landing."""
    journal = Dataset(spark, data_dir).table("tester_journal")
    formatted_ts = format_iso_seconds(col("tested_at")).alias("timestamp")
    return journal.select("event_id", "tested_at", formatted_ts)


def journal_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journal records per date partition that landing the journal would overwrite."""
    journal = drop_nulls(Dataset(spark, data_dir).table("tester_journal"), "tested_at")
    partition_columns = date_partition_columns(col("tested_at"))
    return (
        journal.withColumns(partition_columns)
        .groupBy(*partition_columns)
        .agg(row_count().alias("records"))
    )


def failed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid tests with a failing verdict."""
    return filter_failed(Dataset(spark, data_dir).valid_tests())


def chips_failing_often(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chips with at least three failures at one fab, without a top-N limit."""
    return yields.chips_failing_often(Dataset(spark, data_dir).failed_tests())


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gold table's rows and column order without writing it."""
    return yields.daily_yield_summary(Dataset(spark, data_dir).curated_tests())


def daily_test_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid tests per fab, chip type, test type and day."""
    keys = ("fab", "chip_type", "test_type", "event_date")
    return (
        Dataset(spark, data_dir)
        .timed_tests()
        .groupBy(*keys)
        .agg(row_count().alias("tests"))
    )


def verdicts_by_test_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures per test type; a null verdict counts as neither."""
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("test_type")
    return grouped.agg(
        row_count().alias("tests"),
        metrics.pass_count().alias("passes"),
        metrics.failure_count().alias("failures"),
    )


def verdict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid tests per fab and verdict label (pass, fail or undecided)."""
    passed = col("passed")
    verdict = (
        when(passed, "pass")
        .when(~passed, "fail")
        .otherwise("undecided")
        .alias("verdict")
    )
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("fab", verdict)
    return grouped.agg(row_count().alias("tests"))


def yield_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield per chip family and launch year."""
    grouped = Dataset(spark, data_dir).curated_tests().groupBy("family", "launch_year")
    return grouped.agg(
        row_count().alias("tests"), metrics.yield_pct().alias("yield_pct")
    )


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure percentage per test type and fab."""
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("test_type", "fab")
    return grouped.agg(
        metrics.percent(metrics.failure_count(), row_count()).alias("failure_pct")
    )


def mean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean measurement per chip type and test type."""
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("chip_type", "test_type")
    return grouped.agg(
        metrics.rounded_mean(col("measurement")).alias("avg_measurement")
    )


def reading_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the measurements per chip type and test type."""
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("chip_type", "test_type")
    return grouped.agg(
        metrics.rounded_stddev(col("measurement")).alias("stddev_measurement")
    )


def operator_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded yield and mean measurement per operator and test type."""
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("operator_id", "test_type")
    return grouped.agg(
        metrics.yield_pct().alias("yield_pct"),
        metrics.rounded_mean(col("measurement")).alias("avg_measurement"),
    )


def operators_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operators sorted by ascending yield."""
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("operator_id")
    stats = grouped.agg(
        row_count().alias("tests"), metrics.yield_pct().alias("yield_pct")
    )
    return stats.orderBy(*ascending_nulls_last("yield_pct", "operator_id"))


def daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per date and fab, sorted by those columns with null dates last."""
    grouped = Dataset(spark, data_dir).failed_tests().groupBy("event_date", "fab")
    return grouped.agg(row_count().alias("failures")).orderBy(
        *ascending_nulls_last("event_date", "fab")
    )


def most_tested_chips(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` chips by exact test count."""
    grouped = Dataset(spark, data_dir).valid_tests().groupBy("chip_id")
    return (
        grouped.agg(row_count().alias("tests"))
        .orderBy(desc("tests"), "chip_id")
        .limit(top_n)
    )
