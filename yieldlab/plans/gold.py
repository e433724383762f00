"""Full builds and incremental refreshes of the gold table used by dashboards."""

from pyspark.sql import Column, DataFrame

from yieldlab.reports.yields import daily_yield_summary
from yieldlab.sources.catalog import save_table
from yieldlab.sources.partitioned import PartitionedTable

GOLD_TABLE = "daily_yield_summary"


def build_gold(
    tests: DataFrame, table_name: str, path: str, replace: bool = False
) -> DataFrame:
    """Write and register the summary of all curated tests, and read it back from the catalog."""
    return save_table(
        daily_yield_summary(tests), table_name, path, ["event_date"], replace
    )


def refresh_gold(
    gold: PartitionedTable, tests: DataFrame, changed_rows: DataFrame
) -> Column:
    """Recompute only the date partitions present in ``changed_rows``, using all ``tests``.

    Returns a predicate that matches rows in the refreshed partitions.
    """
    gold.recover()
    partition_filter = gold.partitions_of(changed_rows)
    gold.rewrite(
        daily_yield_summary(tests.filter(partition_filter)), scope=partition_filter
    )
    return partition_filter.eqNullSafe(True)
