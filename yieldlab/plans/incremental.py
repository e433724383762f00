"""Incremental loading of new raw files."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yieldlab.plans.curation import LoadCounts, Loader, counts_per_file
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class IncrementalLoad:
    """Keeps a curated table equivalent to a full reload, assuming landed files are immutable.

    Each run records its file list in the table's ledger before loading, and the per-file counts
    afterwards. An interrupted run is therefore retried with exactly the same files. The retry must
    also use the same ``files_per_step``.
    """

    landing: LandingZone
    loader: Loader
    files_per_step: int = 100_000

    def run(self) -> list[LoadCounts]:
        """Load all new files and return the counts per step, or an empty list if none are new."""
        spark = self.landing.spark
        ledger = self.loader.ledger
        landed_files = self.landing.files()
        run_no = self.loader.begin("load-new")
        files = ledger.plan(run_no, landed_files)
        counts = []
        counts_path = new_scratch_path(spark, "file-counts")
        for step, file_paths in enumerate(self._steps(files)):
            with self.loader.staged(self.landing.read(file_paths)) as staged:
                step_counts = self.loader.add(staged, f"run-{run_no}-{step}")
                counts.append(replace(step_counts, files=len(file_paths)))
                counts_per_file(staged).write.parquet(counts_path, mode="append")
        file_counts = None
        if counts:
            file_counts = files.join(
                spark.read.parquet(counts_path), "file_path", "left"
            ).fillna(0)
        ledger.complete(run_no, file_counts)
        return counts

    def _steps(self, files: DataFrame) -> Iterator[list[str]]:
        """Yield sorted file paths in batches small enough to pass to a reader."""
        remaining = files
        while page := remaining.orderBy("file_path").take(self.files_per_step):
            yield [file_path for (file_path,) in page]
            if len(page) < self.files_per_step:
                return
            remaining = files.filter(col("file_path") > page[-1].file_path)
