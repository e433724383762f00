"""Archival of curated tests that are past their retention period."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql.functions import coalesce, col, isnotnull, lit
from pyspark.sql.types import DateType

from yieldlab.functions.times import landing_date
from yieldlab.schema import extend_schema
from yieldlab.sources.partitioned import PartitionedTable


def archive_table(curated: PartitionedTable, path: str) -> PartitionedTable:
    """Return an archive table with the same layout as ``curated`` plus an ``archived_on`` column."""
    return replace(
        curated, path=path, schema=extend_schema(curated.schema, archived_on=DateType())
    )


def archive_expired(
    curated: PartitionedTable,
    archive: PartitionedTable,
    today: date,
    retention_days: int = 28,
) -> None:
    """Move tests run more than ``retention_days`` before ``today`` to the archive.

    Tests without an event date fall back to their landing date. Missing rows are appended to the
    archive before they are deleted from the curated table, so an interrupted run is safe to retry
    and tests restored by a reload are not archived twice.
    """
    curated.recover()
    archive.recover()
    cutoff_date = today - timedelta(days=retention_days)
    event_date = col("event_date")
    is_expired = (coalesce(event_date, landing_date()) < cutoff_date).eqNullSafe(True)
    expired = curated.read(event_date.isNull() | (event_date < cutoff_date)).filter(
        is_expired
    )
    partition_filter = curated.partitions_of(expired)

    archived = archive.read(partition_filter).drop("archived_on")
    # A reload restores rows without their original load_id, so also match on a null load_id.
    reloaded = archived.filter(isnotnull("load_id")).withColumn("load_id", lit(None))
    rows_to_archive = (
        expired if archived.isEmpty() else expired.exceptAll(archived.union(reloaded))
    )
    archive.append(rows_to_archive.withColumn("archived_on", lit(today)))
    curated.rewrite(
        curated.read(partition_filter).filter(~is_expired), scope=partition_filter
    )
