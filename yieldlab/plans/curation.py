"""Curation: write valid raw tests as enriched Parquet and quarantine the rest as dead letters."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    count_if,
    lit,
    struct,
    when,
)

from yieldlab.functions.times import date_partition_columns, is_late
from yieldlab.operators.enrichment import enrich, with_event_time, with_family
from yieldlab.operators.json_lines import LINE_COLUMN
from yieldlab.operators.key_sets import KeySet
from yieldlab.operators.lookups import Lookup
from yieldlab.operators.validation import (
    Rules,
    summarize_validation_counts,
    violates_rule,
    is_valid,
    filter_valid_rows,
)
from yieldlab.schema import CURATED_COLUMNS, RAW_COLUMNS
from yieldlab.session import run_concurrently
from yieldlab.sources.dead_letters import DeadLetters
from yieldlab.sources.files import WORKING_COPY_OPTIONS, Location
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.ledger import Ledger
from yieldlab.sources.partitioned import PartitionedTable, curated_table, unsorted_write
from yieldlab.sources.runs import IN_LONG_RUN, mark_long_runs
from yieldlab.sources.scratch import new_scratch_path, scratch_scope
from yieldlab.sources.table_state import TableState

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Row and file counts for a load. ``raw`` equals ``valid`` plus ``rejected``."""

    raw: int
    valid: int
    rejected: int
    rejected_distinct: int
    files: int | None = None


def curate(raw: DataFrame, rules: Rules, families: DataFrame) -> DataFrame:
    """Return the valid raw rows enriched with family, event time and date. Duplicates are kept."""
    return enrich(filter_valid_rows(raw, rules), families).select(*CURATED_COLUMNS)


def with_landing_date(resends: DataFrame) -> DataFrame:
    """Derive the landing date partition columns of resent tests from ``sent_at``."""
    date_cols = date_partition_columns(F.col("sent_at"))
    return resends.withColumns(
        {name: col.cast("int") for name, col in date_cols.items()}
    )


def counts_per_file(staged: DataFrame) -> DataFrame:
    """Count the curated, rejected and late rows of each source file for the ledger."""
    valid = F.col("valid")
    return staged.groupBy("file_path").agg(
        count_if(valid).alias("curated_rows"),
        count_if(~valid).alias("rejected_rows"),
        count_if(valid & is_late()).alias("late_rows"),
    )


@dataclass(frozen=True)
class Loader:
    """Writes raw rows to the curated table and dead-letter store, for batch and streaming jobs.

    Every write preserves the corrections already merged into the table.
    """

    curated: PartitionedTable
    dead_letters: DeadLetters
    rules: Rules
    families: DataFrame

    @classmethod
    def at(
        cls, curated_path: str, dead_letter_path: str, rules: Rules, families: DataFrame
    ) -> "Loader":
        """Create a loader that writes to the given paths."""
        spark = families.sparkSession
        outputs = curated_table(spark, curated_path), DeadLetters(
            spark, dead_letter_path
        )
        return cls(*outputs, rules, families)

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.curated)

    @property
    def state(self) -> TableState:
        return TableState(self.curated.spark, self.curated.path)

    @contextmanager
    def staged(
        self, raw: DataFrame, predicate: Column | None = None
    ) -> Iterator[DataFrame]:
        """Stage raw rows with a validity flag and event time in a context-scoped scratch table.

        JSON parsing is the most expensive step of a load, and staging ensures it runs only once.
        Rejects are written to their own partition with their raw text and rejection reasons, so
        reading them skips the ``valid`` rows. Pass ``predicate`` to stage only the matching rows.
        """
        spark = self.curated.spark
        added_fields = self.state.added_fields()
        valid = F.col("valid")
        validated = added_fields.read_from(
            raw.withColumn("valid", is_valid(self.rules)), valid
        )
        columns = (
            *RAW_COLUMNS,
            *added_fields.schema.names,
            "event_ts",
            "event_date",
            "file_path",
            "valid",
        )
        df = with_event_time(validated).select(
            *columns,
            when(~valid, F.col(LINE_COLUMN)).alias(LINE_COLUMN),
            when(~valid, self._reasons()).alias("reasons"),
        )
        if predicate is not None:
            df = df.filter(predicate)
        with scratch_scope(spark):
            staging_dir = Location(spark, new_scratch_path(spark, "load"))
            with unsorted_write(df.sparkSession, open_files=2):
                df.write.options(**WORKING_COPY_OPTIONS).parquet(
                    staging_dir.path, partitionBy="valid"
                )
            staged = staging_dir.read_parquet(df.schema)
            yield mark_long_runs(staged, staging_dir, self.curated.partition_by)

    def reload(self, staged: DataFrame) -> LoadCounts:
        """Append the deduplicated rejects, then overwrite the curated table and its ledger."""
        tests = self.corrected(self.tests_in(staged))
        counts = self._quarantine(staged, self.dead_letters.append)
        self.curated.overwrite(tests)
        self.ledger.complete(1, counts_per_file(staged))
        return counts

    def begin(self, job_name: str) -> int:
        """Claim and return the ledger's next run number for a partial load."""
        self.curated.recover()
        run_no = self.ledger.claim(job_name)
        # An interrupted reload can leave the table empty, so restore the merged corrections.
        if run_no == 1 and self._has_changes() and self.curated.read().isEmpty():
            self.curated.append(self.tests_of_changes(self.state.changes.current()))
        return run_no

    def add(self, staged: DataFrame, load_id: str) -> LoadCounts:
        """Append rows to the curated table and dead-letter store. Idempotent per ``load_id``."""
        tests = self.uncorrected(self.tests_in(self.ledger.not_backfilled(staged)))
        is_first_attempt = (self.curated.folder / "_loads" / load_id).touch()
        if is_first_attempt:
            counts = self._quarantine(staged, self.dead_letters.append)
            self.curated.append(tests.withColumn("load_id", lit(load_id)))
        else:
            counts = self._quarantine(staged, self.dead_letters.append_missing)
            self.append_missing(tests, load_id)
        return counts

    def append_missing(self, tests: DataFrame, load_id: str) -> None:
        """Append tests under ``load_id``, skipping rows an earlier attempt wrote with that id."""
        self.curated.recover()
        tests = tests.drop(IN_LONG_RUN).withColumn("load_id", lit(load_id))
        existing = self.curated.read(self.curated.partitions_of(tests))
        existing = existing.filter(F.col("load_id") == load_id).select(tests.columns)
        self.curated.append(tests if existing.isEmpty() else tests.exceptAll(existing))

    def tests_in(self, staged: DataFrame) -> DataFrame:
        """Return the valid staged rows, enriched and projected for the curated table."""
        return self._stored_columns(with_family(staged.filter("valid"), self.families))

    def tests_of_changes(self, changes: DataFrame) -> DataFrame:
        """Convert the given latest changes to curated rows, excluding withdrawals."""
        upserts = with_landing_date(
            changes.filter(~F.col("withdrawn").eqNullSafe(True))
        )
        return self._stored_columns(enrich(upserts, self.families))

    def uncorrected(self, tests: DataFrame) -> DataFrame:
        """Filter out the tests that a merged change replaces or withdraws."""
        if not self._has_changes():
            return tests
        changed_ids = self.state.changes.read().select("event_id").distinct()
        return KeySet(Lookup.stored(changed_ids), "event_id").others(tests)

    def corrected(self, tests: DataFrame) -> DataFrame:
        """Return the tests with all merged changes applied."""
        if not self._has_changes():
            return tests
        upserts = self.tests_of_changes(self.state.changes.current())
        return self.uncorrected(tests).unionByName(upserts, allowMissingColumns=True)

    def _has_changes(self) -> bool:
        return self.state.changes.last_batch() is not None

    def _stored_columns(self, tests: DataFrame) -> DataFrame:
        columns = *self.curated.schema.names, IN_LONG_RUN
        return tests.select(*(name for name in columns if name in tests.columns))

    def _reasons(self) -> Column:
        """Build the rejection reasons array. Nulls from type mismatches are reported as mistyped."""

        def get_reason(name: str) -> Column:
            field = name.removesuffix("_null")
            return when(
                array_contains("mistyped", field), f"{field}_mistyped"
            ).otherwise(name)

        violations = array(
            *(
                when(violates_rule(rule), get_reason(name))
                for name, rule in self.rules.items()
            )
        )
        return when(F.col("is_object"), array_compact(violations)).otherwise(
            lit(["not_json"])
        )

    def _quarantine(
        self, staged: DataFrame, write_rejects: Callable[[DataFrame], None]
    ) -> LoadCounts:
        """Write the deduplicated rejects and the rejection evidence, and return the load counts."""
        rejects = staged.filter(~F.col("valid"))
        reject_keys = rejects.select(struct(*RAW_COLUMNS).alias("reject"))
        valid_placeholders = staged.filter("valid").select(lit(None))
        grouped_counts = reject_keys.union(valid_placeholders).groupBy("reject").count()
        jobs = [
            lambda: LoadCounts(
                **summarize_validation_counts(grouped_counts).first().asDict()
            )
        ]
        if not rejects.isEmpty():
            jobs.append(lambda: write_rejects(rejects.select(*RAW_COLUMNS).distinct()))
            jobs.append(lambda: self.dead_letters.append_evidence(rejects))
        counts, *_ = run_concurrently(staged.sparkSession, *jobs)
        log.info("Loading into %s: %s", self.curated.path, counts)
        return counts


def reload_all(landing: LandingZone, loader: Loader) -> LoadCounts:
    """Reload all raw files. Fail fast on an empty landing zone to avoid truncating the table."""
    if not (file_count := landing.count_files()):
        raise FileNotFoundError(f"There are no raw files in {landing.path}")
    log.info("Found %d raw files in %s", file_count, landing.path)
    with loader.staged(landing.read()) as staged:
        return replace(loader.reload(staged), files=file_count)


def curate_files(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    dead_letter_path: str,
    rules: Rules,
    families: DataFrame,
) -> LoadCounts:
    """Run a full reload using the given raw, curated and dead-letter paths."""
    loader = Loader.at(curated_path, dead_letter_path, rules, families)
    return reload_all(LandingZone(spark, raw_path), loader)
