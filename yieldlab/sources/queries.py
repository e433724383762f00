"""Queries that run each reader and writer on a dataset directory, writing to scratch locations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yieldlab.functions.metrics import row_count, yield_pct
from yieldlab.functions.times import landing_date
from yieldlab.operators.validation import filter_rejected_rows
from yieldlab.schema import CURATED_COLUMNS, EVENT_COLUMNS, LANDING_COLUMNS, RAW_COLUMNS
from yieldlab.sources.catalog import register, save_table
from yieldlab.sources.dataset import Dataset
from yieldlab.sources.dead_letters import DeadLetters
from yieldlab.sources.landing import LandingZone, day_folder
from yieldlab.sources.line_archive import aggregate_by_archived_file
from yieldlab.sources.partitioned import read_slice
from yieldlab.sources.results import run_sql

OPERATOR_WORKLOAD = """
    SELECT operator_id, count(*) AS tests, count_if(NOT passed) AS failures
    FROM valid_tests
    GROUP BY operator_id
"""


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine event fields of every non-blank raw line."""
    return Dataset(spark, data_dir).restore_landing().read().select(*EVENT_COLUMNS)


def scan_landing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with their landing date and the text of lines that don't match the schema."""
    return (
        Dataset(spark, data_dir)
        .restore_landing()
        .read()
        .select(*RAW_COLUMNS, "unread_text")
    )


def lines_per_day_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each date partition of the landing zone, including blank lines."""
    lines_df = Dataset(spark, data_dir).restore_landing().lines()
    return lines_df.groupBy(*LANDING_COLUMNS).agg(row_count().alias("lines"))


def landing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total size of the raw files, raising an error if there are none."""
    parts_df = Dataset(spark, data_dir).restore_landing(keep_names=True).require_files()
    return aggregate_by_archived_file(parts_df).agg(
        row_count().alias("files"), F.sum("bytes").alias("bytes")
    )


def land_daily_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tester journal as raw JSON and read it back with each line's date partition."""
    dataset = Dataset(spark, data_dir)
    landing = LandingZone(spark, dataset.output("raw"))
    landing.land(dataset.table("tester_journal"))
    dated_df = landing.read().select(
        *EVENT_COLUMNS, day_folder(col("file_uri")).alias("folder")
    )
    return dated_df.unionByName(landing.read_undated(), allowMissingColumns=True)


def refiled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid tests to a new landing zone by event date and count the lines per partition."""
    dataset = Dataset(spark, data_dir)
    landing = LandingZone(spark, dataset.output("raw"))
    landing.land(dataset.timed_tests(), "event_ts")
    line_counts_df = landing.lines().groupBy("file_uri").count()
    by_partition = line_counts_df.groupBy(day_folder(col("file_uri")).alias("folder"))
    return by_partition.agg(F.sum("count").alias("lines"))


def dead_letter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct rejected tests to a new dead-letter directory and read them back."""
    dataset = Dataset(spark, data_dir)
    dead_letters = DeadLetters(spark, dataset.output("dead-letters"))
    dead_letters.append(filter_rejected_rows(dataset.raw_tests(), dataset.rules))
    return dead_letters.read().select(*RAW_COLUMNS)


def dead_letters_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored dead letters per landing date."""
    by_date = dead_letter_rejects(spark, data_dir).groupBy(
        landing_date().alias("landing_date")
    )
    return by_date.agg(row_count().alias("dead_letters"))


def scan_pruned(
    spark: SparkSession,
    data_dir: str,
    fabs: Sequence[str] = ("Kelmuth_G3",),
    first: date = date(2025, 12, 22),
    last: date = date(2025, 12, 28),
) -> DataFrame:
    """Read the curated tests for the given fabs and date range using partition pruning."""
    tests_df = read_slice(Dataset(spark, data_dir).store_curated(), fabs, first, last)
    return tests_df.select(*EVENT_COLUMNS, "family", "event_date")


def stored_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tests in each partition of the stored curated table."""
    table = Dataset(spark, data_dir).store_curated()
    return table.read().groupBy(*table.partition_by).agg(row_count().alias("tests"))


def curated_tests_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the curated table in the catalog and read it by its database-qualified name."""
    dataset = Dataset(spark, data_dir)
    return register(dataset.store_curated(), f"{dataset.new_database()}.tests").select(
        *CURATED_COLUMNS
    )


def registered_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the curated table and list its partitions from the catalog."""
    dataset = Dataset(spark, data_dir)
    table_name = f"{dataset.new_database()}.tests"
    register(dataset.store_curated(), table_name)
    return spark.sql(f"SHOW PARTITIONS {table_name}")


def family_yield_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily yield per chip family as an external table and read it back by name."""
    dataset = Dataset(spark, data_dir)
    by_family_date = dataset.curated_tests().groupBy("family", "event_date")
    yield_df = by_family_date.agg(
        row_count().alias("tests"), yield_pct().alias("yield_pct")
    )
    table_name = f"{dataset.new_database()}.family_yield"
    return save_table(
        yield_df, table_name, dataset.output("family-yield"), ["event_date"]
    )


def operator_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests and failures per operator in SQL, save the result as CSV and read it back."""
    dataset = Dataset(spark, data_dir)
    database = dataset.database_with_valid_tests("valid_tests")
    return run_sql(spark, OPERATOR_WORKLOAD, database, dataset.output("results")).rows
