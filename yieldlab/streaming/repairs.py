"""Streaming job that matches rejected tests to their resends."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_sub, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from yieldlab.functions.times import landing_date
from yieldlab.operators.selection import drop_nulls
from yieldlab.operators.validation import Rules, filter_rejected_rows, filter_valid_rows
from yieldlab.sources.batch_log import BatchLog, keep_latest_by
from yieldlab.streaming.runner import Runner

_REPAIR_SCHEMA = (
    "event_id string, landing_date date, repairs long, first_repaired_at timestamp_ntz"
)


@dataclass(frozen=True)
class RejectResendMatcher:
    """Counts valid resends within ``days`` for each rejected event ID and landing date.

    A stream-stream outer join requires a watermark, which would drop late rows. Instead, each
    resend is exploded to every landing date it could match, and the two streams are unioned and
    aggregated.
    """

    spark: SparkSession
    path: str
    days: int = 7

    def start(
        self, raw: DataFrame, resends: DataFrame, rules: Rules, runner: Runner
    ) -> StreamingQuery:
        rejected_df = drop_nulls(
            filter_rejected_rows(raw, rules, distinct=False), "event_id"
        ).select(
            "event_id",
            landing_date().alias("landing_date"),
            lit(True).alias("is_rejected"),
        )
        sent_date = col("sent_at").cast("date")
        candidate_dates = sequence(date_sub(sent_date, self.days - 1), sent_date)
        valid_resends_df = filter_valid_rows(
            resends.filter(~col("withdrawn").eqNullSafe(True)), rules
        )
        repairs_df = _deduplicate_stream(
            valid_resends_df.select("resend_id", "event_id", "sent_at")
        ).select("event_id", explode(candidate_dates).alias("landing_date"), "sent_at")
        matches_df = (
            rejected_df.unionByName(repairs_df, allowMissingColumns=True)
            .groupBy("event_id", "landing_date")
            .agg(
                bool_or("is_rejected").alias("is_rejected"),
                count("sent_at").alias("repairs"),
                F.min("sent_at").alias("first_repaired_at"),
            )
        )
        return runner.start(
            matches_df.filter("is_rejected"), self._log.write, large_state=True
        )

    def read(self) -> DataFrame:
        """Return all rejected events so far, with ``repairs`` set to 0 if no resend has matched."""
        return self._log.current()

    @property
    def _log(self) -> BatchLog:
        return BatchLog(
            self.spark,
            self.path,
            _REPAIR_SCHEMA,
            keep_latest_by(["event_id", "landing_date"]),
        )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Streaming ``distinct`` has no map-side combine, so each Arrow batch is deduplicated before the
    shuffle. This prevents a heavily duplicated message from causing skew in a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).distinct()
