"""Backfills and corrections for curated tests. Each job rewrites only the affected partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct

from yieldlab.functions.metrics import percent
from yieldlab.operators.enrichment import with_event_time, with_family
from yieldlab.operators.key_sets import KeySet
from yieldlab.operators.lookups import Lookup, join_lookup, require_unique
from yieldlab.operators.selection import drop_nulls, get_latest_records
from yieldlab.operators.validation import Rules, is_valid
from yieldlab.plans.curation import Loader, with_landing_date
from yieldlab.schema import FAMILY_SCHEMA
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.partitioned import PartitionedTable
from yieldlab.sources.scratch import materialize
from yieldlab.sources.table_state import last_sent


def backfill(
    curated: PartitionedTable, tests: DataFrame, start: date, end: date
) -> None:
    """Overwrite the dates from ``start`` to ``end``, inclusive, with the tests in that range."""
    curated.recover()
    date_filter = col("event_date").between(start, end)
    curated.rewrite(tests.filter(date_filter), scope=date_filter)


def backfill_files(
    landing: LandingZone, loader: Loader, start: date, end: date
) -> None:
    """Rebuild a date range from all raw files, preserving merged corrections.

    The ledger records which dates were backfilled from files that have not been loaded yet, so a
    later load of those files adds only their remaining tests.
    """
    landing.require_files()
    run_no = loader.begin(f"backfill-{start}-{end}")
    with loader.staged(landing.read(), col("event_date").between(start, end)) as staged:
        backfill(loader.curated, loader.corrected(loader.tests_in(staged)), start, end)
        loader.ledger.complete_backfill(run_no, staged, start, end)


def merge_resends(loader: Loader, resends: DataFrame) -> None:
    """Upsert corrected and new tests into the curated table by event id, and delete withdrawn ones.

    The most recently sent message for each id, across this and earlier calls, replaces all stored
    rows with that id and also applies to later loads. Invalid messages become dead letters.
    """
    curated = loader.curated
    change_log = loader.state.changes
    is_change = _is_change(loader.rules)
    curated.recover()
    loader.dead_letters.append_missing(with_landing_date(resends.filter(~is_change)))
    change_log.write(
        _get_latest_changes(resends, loader.rules), batch := change_log.next_batch()
    )

    event_ids = Lookup.stored(
        change_log.read().filter(col("batch") == batch).select("event_id")
    )
    changed_keys = KeySet(event_ids, "event_id")
    latest_changes = last_sent(changed_keys.matching(change_log.read()))
    upserts = materialize(loader.tests_of_changes(latest_changes))
    replaced = changed_keys.matching(
        curated.read().select("event_id", *curated.partition_by)
    )
    partition_filter = curated.partitions_of(
        replaced.unionByName(upserts, allowMissingColumns=True)
    )
    unchanged = changed_keys.others(curated.read(partition_filter))
    curated.rewrite(
        unchanged.unionByName(upserts, allowMissingColumns=True), scope=partition_filter
    )


def preview_resends(tests: DataFrame, resends: DataFrame, rules: Rules) -> DataFrame:
    """Dry-run ``merge_resends``: return each fab's daily test count and yield before and after."""
    report_cols = ("fab", "event_date", "passed")
    changes = materialize(_get_latest_changes(resends, rules))
    changed_ids = changes.select("event_id", lit(False).alias("after"))
    existing = join_lookup(tests, changed_ids, ["event_id"], "left").select(
        *report_cols, "after"
    )
    upserts = with_event_time(changes.filter(~_is_withdrawal()))
    upserts = upserts.select(*report_cols, lit(False).alias("before"))
    before = col("before")
    after = col("after")
    passed = col("passed")
    return (
        existing.unionByName(upserts, allowMissingColumns=True)
        .fillna(True, ["before", "after"])
        .groupBy("fab", "event_date")
        .agg(
            count_if(before).alias("tests_before"),
            count_if(after).alias("tests_after"),
            percent(count_if(before & passed), count_if(before)).alias(
                "yield_before_pct"
            ),
            percent(count_if(after & passed), count_if(after)).alias("yield_after_pct"),
        )
    )


def upsert_families(families: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the family lookup with the latest change for each chip type upserted."""
    upserts = get_latest_records(
        drop_nulls(changes, "chip_type"), ["chip_type"], ["changed_at", "change_id"]
    )
    upserts = upserts.select(*FAMILY_SCHEMA.names)
    return families.join(upserts, "chip_type", "anti").unionByName(upserts)


def update_families(
    curated: PartitionedTable, families: DataFrame, changes: DataFrame, lookup_path: str
) -> DataFrame:
    """Write the updated lookup, re-enrich the curated table from it, and return the stored lookup.

    ``lookup_path`` must not exist yet, so the previous lookup remains available for rollback.
    """
    updated = upsert_families(families, changes)
    require_unique(updated, "chip_type")
    updated.write.parquet(lookup_path)
    stored = curated.spark.read.schema(FAMILY_SCHEMA).parquet(lookup_path)
    reenrich(curated, stored)
    return stored


def reenrich(curated: PartitionedTable, families: DataFrame) -> None:
    """Rewrite the partitions in which a family or launch year differs from the lookup."""
    curated.recover()
    existing = curated.read()
    family_values = struct("family", "launch_year")
    stale = with_family(
        existing.withColumn("stored_values", family_values), families
    ).filter(~family_values.eqNullSafe(col("stored_values")))
    curated.rewrite(
        with_family(existing.filter(curated.partitions_of(stale)), families)
    )


def _is_withdrawal() -> Column:
    return col("withdrawn").eqNullSafe(True) & isnotnull("event_id")


def _is_change(rules: Rules) -> Column:
    return is_valid(rules) | _is_withdrawal()


def _get_latest_changes(resends: DataFrame, rules: Rules) -> DataFrame:
    return last_sent(resends.filter(_is_change(rules)))
