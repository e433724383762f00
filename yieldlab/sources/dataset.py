"""Access to a dataset: a directory of Parquet tables, such as ``test_events.parquet``."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yieldlab import schema
from yieldlab.operators.enrichment import enrich, with_event_time
from yieldlab.operators.selection import filter_failed
from yieldlab.operators.validation import (
    AllowedValues,
    Rules,
    build_allow_list,
    standard_rules,
    standard_rules_sql,
    filter_valid_rows,
)
from yieldlab.sources.catalog import create_database, create_external_table
from yieldlab.sources.dead_letters import DeadLetters
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.line_archive import (
    day_folders,
    restore_dead_letters,
    restore_landing,
)
from yieldlab.sources.partitioned import PartitionedTable, curated_table
from yieldlab.sources.scratch import new_scratch_path

TABLES = {
    "test_events": schema.RAW_SCHEMA,
    "landing_lines": schema.LINE_ARCHIVE_SCHEMA,
    "tester_journal": schema.JOURNAL_SCHEMA,
    "resent_tests": schema.RESEND_SCHEMA,
    "dead_letter_backlog": schema.LINE_ARCHIVE_SCHEMA,
    "chip_families": schema.FAMILY_SCHEMA,
    "approved_fabs": schema.FAB_SCHEMA,
    "family_changes": schema.FAMILY_CHANGE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a dataset directory. Outputs go to scratch locations."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    @cached_property
    def approved_fabs(self) -> AllowedValues:
        return build_allow_list(self.table("approved_fabs"), "fab")

    @cached_property
    def rules(self) -> Rules:
        return standard_rules(self.approved_fabs)

    def families(self) -> DataFrame:
        return self.table("chip_families")

    def landing_lines(self) -> DataFrame:
        """Return the archived raw lines with their year, month and day partition columns."""
        partition_columns = {
            name: value.cast("int") for name, value in day_folders().items()
        }
        return self.table("landing_lines").withColumns(partition_columns)

    def raw_tests(self) -> DataFrame:
        return self.table("test_events")

    def valid_tests(self) -> DataFrame:
        return filter_valid_rows(self.raw_tests(), self.rules)

    def timed_tests(self) -> DataFrame:
        """Return valid tests with their event timestamp and date."""
        return with_event_time(self.valid_tests())

    def failed_tests(self) -> DataFrame:
        """Return valid failed tests with event time. Filters first to validate fewer rows."""
        return with_event_time(
            filter_valid_rows(filter_failed(self.raw_tests()), self.rules)
        )

    def curated_tests(self) -> DataFrame:
        """Return valid tests enriched with event timestamp, date and chip family."""
        return enrich(self.valid_tests(), self.families())

    def output(self, label: str) -> str:
        """Return a new scratch path."""
        return new_scratch_path(self.spark, label)

    def new_database(self) -> str:
        """Create an empty database in a scratch location and return its name."""
        name = f"yieldlab_{uuid4().hex}"
        create_database(self.spark, name, self.output("database"))
        return name

    def database_with_valid_tests(self, view_name: str) -> str:
        """Create a database with a view that queries valid tests in place; return the database name."""
        database = self.new_database()
        for name in ("test_events", "approved_fabs"):
            path = f"{self.path}/{name}.parquet"
            create_external_table(self.spark, f"{database}.{name}", TABLES[name], path)
        is_valid = standard_rules_sql(f"{database}.approved_fabs")
        valid_tests_sql = f"SELECT * FROM {database}.test_events WHERE {is_valid}"
        self.spark.sql(f"CREATE VIEW {database}.{view_name} AS {valid_tests_sql}")
        return database

    def store_curated(self) -> PartitionedTable:
        """Write the curated tests to a new partitioned table."""
        table = curated_table(self.spark, self.output("curated"))
        table.overwrite(self.curated_tests())
        return table

    def restore_landing(self, keep_names: bool = False) -> LandingZone:
        """Write the archived raw lines to a new landing zone."""
        return restore_landing(
            self.table("landing_lines"), self.output("raw"), keep_names
        )

    def restore_backlog(self) -> DeadLetters:
        """Write the archived dead letters to a new dead-letter directory."""
        return restore_dead_letters(
            self.table("dead_letter_backlog"), self.output("backlog")
        )
