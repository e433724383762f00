"""Runner that starts or resumes a streaming query from its checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yieldlab.session import temporary_settings
from yieldlab.sources.scratch import scratch_scope

# For state that grows with the number of tests: store it on disk and checkpoint only the changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


@dataclass(frozen=True)
class Runner:
    """Runs a streaming query with a given checkpoint location and trigger interval.

    If ``every`` is None, the query processes all available data and stops.
    """

    checkpoint: str
    every: timedelta | None = None

    def start(
        self,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch's new or updated rows and its ID to ``sink``."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(stream_df.sparkSession):
                sink(batch_df, batch_id)

        trigger = {"availableNow": True}
        if self.every is not None:
            trigger = {
                "processingTime": f"{self.every // timedelta(milliseconds=1)} milliseconds"
            }
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(run_batch)
            .trigger(**trigger)
        )
        with temporary_settings(
            stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF if large_state else {}
        ):
            return writer.start(checkpointLocation=self.checkpoint)
