"""Ledger of the raw files ingested into a curated table, checked and updated by every load.

It is stored in the table directory, so it is overwritten or deleted together with the data.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, exists, isnull, lit, struct

from yieldlab.operators.lookups import join_lookup
from yieldlab.sources.batch_log import BatchLog
from yieldlab.sources.partitioned import PartitionedTable

FILE_COUNT_COLUMNS = ("curated_rows", "rejected_rows", "late_rows")


@dataclass(frozen=True)
class Ledger:
    """Log of numbered runs. A job claims a run, modifies the table, then completes the run."""

    table: PartitionedTable

    def is_empty(self) -> bool:
        """Return True if no run has been completed."""
        return self._loaded.last_batch() is None

    def claim(self, job: str) -> int:
        """Claim the next run and return its number. Only the same job can resume an unfinished run."""
        run_no = self._loaded.next_batch()
        claims_dir = self.table.folder / f"_ledger/claims/{run_no}"
        claiming_jobs = claims_dir.names()
        if other_jobs := set(claiming_jobs) - {job}:
            raise RuntimeError(
                f"{self.table.path} needs {other_jobs.pop()} repeated, or a full reload"
            )
        is_first_claim = run_no == 1 and not claiming_jobs
        if (
            is_first_claim
            and not self.table.read().filter(isnull("resend_id")).isEmpty()
        ):
            raise FileExistsError(
                f"{self.table.path} holds rows of unknown files; reload it"
            )
        (claims_dir / job).touch()
        return run_no

    def plan(self, run_no: int, files_df: DataFrame) -> DataFrame:
        """Return the new ``file_path``s to load. Retries reuse the list from the first attempt."""
        plan_dir = self.table.folder / f"_ledger/planned/{run_no}"
        plan_log = BatchLog(self.table.spark, plan_dir.path, "file_path string")
        if plan_log.last_batch() is None:
            plan_log.write(self.not_loaded(files_df), 1)
        return plan_log.current()

    def complete(self, run_no: int, files_df: DataFrame | None) -> None:
        """Complete a run, recording ``file_path`` and ``FILE_COUNT_COLUMNS`` per loaded file."""
        self._loaded.write(files_df, run_no)

    def complete_backfill(
        self, run_no: int, tests_df: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Complete a backfill run, recording its date range for source files not yet loaded."""
        pending_files_df = self.not_loaded(tests_df.select("file_path").distinct())
        date_range = {"first": lit(start_date), "last": lit(end_date)}
        self._backfilled.write(
            pending_files_df.withColumns(date_range), self._backfilled.next_batch()
        )
        self.complete(run_no, None)

    def loaded_files(self) -> DataFrame:
        """Return each loaded file with its run number and curated, rejected and late row counts."""
        run_no = col("batch").cast("int").alias("run_no")
        return self._loaded.read().select("file_path", run_no, *FILE_COUNT_COLUMNS)

    def not_loaded(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_path`` has not been loaded by any run."""
        if self.is_empty():
            return df
        return join_lookup(
            df, self._loaded.read().select("file_path"), ["file_path"], "anti"
        )

    def not_backfilled(self, tests_df: DataFrame) -> DataFrame:
        """Filter out the tests in new files that a backfill has already ingested."""
        if self._backfilled.last_batch() is None:
            return tests_df
        date_ranges = collect_set(struct("first", "last")).alias("_ranges")
        backfilled_df = self._backfilled.read().groupBy("file_path").agg(date_ranges)
        is_backfilled = exists(
            "_ranges", lambda r: col("event_date").between(r["first"], r["last"])
        )
        joined_df = join_lookup(tests_df, backfilled_df, ["file_path"], "left")
        return joined_df.filter(~is_backfilled.eqNullSafe(True)).drop("_ranges")

    @property
    def _loaded(self) -> BatchLog:
        return self._log(
            "loaded", ", ".join(f"{column} long" for column in FILE_COUNT_COLUMNS)
        )

    @property
    def _backfilled(self) -> BatchLog:
        return self._log("backfilled", "first date, last date")

    def _log(self, name: str, columns_ddl: str) -> BatchLog:
        log_dir = self.table.folder / f"_ledger/{name}"
        return BatchLog(
            self.table.spark, log_dir.path, f"file_path string, {columns_ddl}"
        )
