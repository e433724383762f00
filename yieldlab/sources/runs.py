"""Avoid shuffling rows that are already co-located when writing a partitioned table.

A run is the set of rows in one input file that belong to the same output partition. Most tests
arrive on their event date, and a rewrite keeps most rows in the same partition, so most rows in a
large write belong to long runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from yieldlab.operators.lookups import Lookup
from yieldlab.sources.files import Location

# This flag only affects which task writes a row. Null is treated as false.
IN_LONG_RUN = "_in_long_run"

# Minimum run length that justifies a separate output file.
_LONG_RUN_ROWS = 5_000
# Up to this size, a full shuffle is cheap and produces the fewest files.
_SMALL_WRITE_BYTES = 16 * 1024 * 1024


def mark_long_runs(
    rows: DataFrame, source_dir: Location, partition_by: Sequence[str]
) -> DataFrame:
    """Add ``IN_LONG_RUN`` to ``rows`` read directly from ``source_dir`` if it reduces shuffling."""
    if source_dir.size() <= _SMALL_WRITE_BYTES:
        return rows
    keyed_df = rows.withColumn("_run", xxhash64("_metadata.file_path", *partition_by))
    long_runs_df = (
        keyed_df.groupBy("_run").count().filter(col("count") >= _LONG_RUN_ROWS)
    )
    run_lookup = Lookup.stored(
        long_runs_df.select("_run", lit(True).alias(IN_LONG_RUN))
    )
    if not run_lookup.is_small or run_lookup.rows.isEmpty():
        return rows
    return run_lookup.join_to(keyed_df, ["_run"], "left").drop("_run")


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, skipping the shuffle for rows flagged ``IN_LONG_RUN``.

    Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
    """
    if IN_LONG_RUN not in rows.columns:
        return rows.hint("rebalance", *partition_by)
    in_long_run = col(IN_LONG_RUN).eqNullSafe(True)
    short_runs_df = rows.filter(~in_long_run).drop(IN_LONG_RUN)
    return (
        rows.filter(in_long_run)
        .drop(IN_LONG_RUN)
        .union(rebalance_by_partition(short_runs_df, partition_by))
    )
