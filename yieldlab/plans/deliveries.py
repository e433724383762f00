"""Data quality checks that hold back failing daily deliveries before they reach reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import DateType

from yieldlab.functions.metrics import row_count
from yieldlab.functions.times import landing_date
from yieldlab.operators.lookups import Lookup, join_lookup
from yieldlab.operators.validation import (
    is_valid,
    filter_rejected_rows,
    filter_valid_rows,
)
from yieldlab.plans.curation import Loader, curate
from yieldlab.schema import RAW_COLUMNS, RAW_SCHEMA, extend_schema
from yieldlab.sources.batch_log import BatchLog, keep_latest_by
from yieldlab.sources.partitioned import PartitionedTable
from yieldlab.sources.scratch import materialize, scratch_scope

PUBLISHED = "published"
HELD = "held"
RELEASED = "released"

_STATUS_SCHEMA = "landing_date date, status string, raw_rows long, rejected_rows long"
_LOAD_ID = "delivery"


@dataclass(frozen=True)
class DeliveryQualityGate:
    """Quality gate for a curated table. All loads into a gated table must go through it.

    A delivery consists of all rows with the same landing date, so check a day only once it is
    complete. Statuses and held rows are stored under ``path``. An interrupted check or release is
    safe to retry.
    """

    loader: Loader
    path: str
    max_rejected_pct: int = 5

    def check(self, raw: DataFrame) -> None:
        """Publish or hold each delivery that has no status yet. All rejects become dead letters."""
        loader, key_cols = self.loader, ["landing_date"]
        if not loader.ledger.is_empty():
            raise FileExistsError(
                f"{loader.curated.path} is loaded file by file, without checks"
            )
        df = raw.select(*RAW_COLUMNS, landing_date().alias("landing_date"))
        with scratch_scope(raw.sparkSession):
            df = materialize(join_lookup(df, self.statuses(), key_cols, "anti"))
            exceeds_limit = (
                col("rejected_rows") * 100 > col("raw_rows") * self.max_rejected_pct
            )
            statuses = df.groupBy(*key_cols).agg(
                row_count().alias("raw_rows"),
                count_if(~is_valid(loader.rules)).alias("rejected_rows"),
            )
            status = when(exceeds_limit, HELD).otherwise(PUBLISHED)
            statuses = Lookup.stored(statuses.withColumn("status", status))
            held = statuses.part(
                lambda deliveries: deliveries.filter(col("status") == HELD)
            )

            loader.dead_letters.append_missing(filter_rejected_rows(df, loader.rules))
            self.held.recover()
            self.held.rewrite(
                filter_valid_rows(held.join_to(df, key_cols, "semi"), loader.rules)
            )
            self._publish(held.join_to(df, key_cols, "anti"), statuses.rows)

    def release(self, delivery_date: date) -> None:
        """Move a held delivery into the curated table. This operation is idempotent."""
        date_filter = col("landing_date") == delivery_date
        delivery = self.statuses().filter(date_filter)
        if (status_row := delivery.first()) is None or status_row.status == PUBLISHED:
            raise ValueError(f"No delivery of {delivery_date} has been held")
        self.held.recover()
        held_rows = self.held.read(date_filter)
        if status_row.status == HELD:
            self._publish(held_rows, delivery.withColumn("status", lit(RELEASED)))
        self.held.rewrite(held_rows.limit(0), scope=date_filter)

    def statuses(self) -> DataFrame:
        """Return the status and the raw and rejected row counts of each checked delivery."""
        return self._log.current()

    @property
    def held(self) -> PartitionedTable:
        """The table of valid rows pending release."""
        spark = self.loader.curated.spark
        schema = extend_schema(RAW_SCHEMA, landing_date=DateType())
        return PartitionedTable(spark, f"{self.path}/held", schema, ("landing_date",))

    @property
    def _log(self) -> BatchLog:
        spark = self.loader.curated.spark
        merge_fn = keep_latest_by(["landing_date"])
        return BatchLog(spark, f"{self.path}/statuses", _STATUS_SCHEMA, merge_fn)

    def _publish(self, raw: DataFrame, statuses: DataFrame) -> None:
        tests = curate(raw, self.loader.rules, self.loader.families)
        self.loader.append_missing(self.loader.uncorrected(tests), _LOAD_ID)
        self._log.write(statuses, self._log.next_batch())
