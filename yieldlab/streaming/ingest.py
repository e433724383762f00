"""Streaming ingestion jobs: curate landing files and deduplicate redelivered test events."""

from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from yieldlab.operators.joins import prefilter_by_keys, except_distinct
from yieldlab.plans.curation import Loader, counts_per_file
from yieldlab.schema import EVENT_COLUMNS, EVENT_SCHEMA, extend_schema
from yieldlab.session import cached
from yieldlab.sources.partitioned import PartitionedTable
from yieldlab.streaming.runner import Runner


def start_curation(raw: DataFrame, loader: Loader, runner: Runner) -> StreamingQuery:
    """Route each row of a landing zone stream to the curated or dead-letter table exactly once.

    Each micro-batch is recorded as a run in the table's ledger and skips files already ingested by
    any load.
    """
    stream_id = uuid5(NAMESPACE_URL, runner.checkpoint).hex[:12]

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{stream_id}-{batch_id}"
        run_no = loader.begin(load_id)
        with loader.staged(loader.ledger.not_loaded(batch_df)) as staged:
            loader.add(staged, load_id)
            loader.ledger.complete(run_no, counts_per_file(staged))

    return runner.start(raw, load_batch)


@dataclass(frozen=True)
class DistinctTests:
    """Deduplicates a stream of test events, regardless of how late duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep a second copy of all history in the state
    store. This job deduplicates against the output table instead. Duplicates share an event date,
    so each micro-batch reads only the partitions for its own dates.
    """

    spark: SparkSession
    path: str

    def start(self, tests: DataFrame, runner: Runner) -> StreamingQuery:
        return runner.start(tests.select(*self._table.schema.names), self._add)

    def read(self) -> DataFrame:
        return self._table.read().select(*EVENT_COLUMNS)

    @property
    def _table(self) -> PartitionedTable:
        schema = extend_schema(EVENT_SCHEMA, event_date=DateType())
        return PartitionedTable(self.spark, self.path, schema, ("event_date",))

    def _add(self, batch_df: DataFrame, _: int) -> None:
        table = self._table
        table.recover()
        with cached(batch_df):
            existing_df = prefilter_by_keys(
                table.read(table.partitions_of(batch_df)), batch_df, ["event_id"]
            )
            table.append(except_distinct(batch_df, existing_df))
