"""A Parquet table of sequentially numbered batches with idempotent writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from yieldlab.operators.selection import get_latest_records
from yieldlab.sources.files import PARQUET_OPTIONS, Location

# Compacts a DataFrame with a ``batch`` column to its current state.
Compactor = Callable[[DataFrame], DataFrame]

_MARKERS_PER_FOLDER = 1000


def keep_latest_by(keys: Sequence[str]) -> Compactor:
    """Return a compactor that keeps the latest record for each key."""
    return lambda df: get_latest_records(df, keys, ["batch"])


@dataclass(frozen=True)
class BatchLog:
    """A log stored in ``batch=N`` partitions. A batch is visible only once it is committed.

    Every ``period`` batches, earlier batches are compacted into a snapshot, so a read opens at most
    ``period`` batches. Snapshots alternate between two directories, and a new one takes effect only
    when the batch that triggered it commits, so an interrupted snapshot write has no effect.
    """

    spark: SparkSession
    path: str
    columns: str
    fold: Compactor = lambda df: df
    period: int = 16

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        markers_dir = self._folder / "_complete"
        for bucket in sorted(markers_dir.names(), key=int, reverse=True):
            if batch_ids := (markers_dir / bucket).names():
                return max(map(int, batch_ids))
        return None

    def next_batch(self) -> int:
        """Return the next batch ID to write, starting at 1."""
        return (self.last_batch() or 0) + 1

    def write(self, df: DataFrame | None, batch_id: int) -> None:
        """Write the next batch or retry the latest one. Pass None to commit an empty batch."""
        last_id = self.last_batch()
        if last_id is not None and batch_id not in (last_id, last_id + 1):
            position = "already past" if batch_id < last_id else "not yet at"
            raise ValueError(
                f"{self.path} is {position} batch {batch_id}; it has another writer"
            )
        if batch_id % self.period == 0 and last_id == batch_id - 1:
            self._save(
                self.fold(self.read()).hint("rebalance"), self._snapshot(batch_id)
            )
        if df is not None:
            self._save(
                df.select(*self._schema.names), self._folder / f"batch={batch_id}"
            )
        (
            self._folder / f"_complete/{batch_id // _MARKERS_PER_FOLDER}/{batch_id}"
        ).touch()

    def read(self) -> DataFrame:
        """Read the snapshot and subsequent committed batches, including the ``batch`` column."""
        last_id = self.last_batch()
        schema = self._schema.add("batch", "long")
        batch_ids = (
            []
            if last_id is None
            else range(last_id - last_id % self.period, last_id + 1)
        )
        batch_dirs = (self._folder / f"batch={batch_id}" for batch_id in batch_ids)
        recent_df = self._folder.read_parquet(
            schema, [d.path for d in batch_dirs if d.exists()]
        )
        if (last_id or 0) < self.period:
            return recent_df
        return self._snapshot(last_id).read_parquet(schema).union(recent_df)

    def current(self) -> DataFrame:
        """Return the compacted current state, without the ``batch`` column."""
        return self.fold(self.read()).select(*self._schema.names)

    def history(self) -> DataFrame:
        """Read all committed batches without compaction, including the ``batch`` column."""
        df = self._folder.read_parquet(self._schema.add("batch", "long"))
        return df.filter(col("batch") <= lit(self.last_batch()))

    @property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def _snapshot(self, batch_id: int) -> Location:
        return self._folder / f"_snapshots/{batch_id // self.period % 2}"

    @staticmethod
    def _save(df: DataFrame, output_dir: Location) -> None:
        df.write.options(**PARQUET_OPTIONS).parquet(output_dir.path, mode="overwrite")
