"""Compaction of the small files produced by daily appends and late-arriving rows."""

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor

from yieldlab.functions.metrics import row_count
from yieldlab.operators.lookups import Lookup
from yieldlab.sources.partitioned import PartitionedTable


def list_data_files(table: PartitionedTable) -> DataFrame:
    """Return the partition values, ``file_uri`` and row count (``rows``) of each non-empty file."""
    by_file = table.read_with_positions().groupBy(*table.partition_by, "file_uri")
    return by_file.agg(row_count().alias("rows"))


def compact(table: PartitionedTable, rows_per_file: int = 1_000_000) -> None:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows.

    Partitions that are already compact are skipped. Each row's position in its partition is derived
    from its row index in the source file, so a skewed partition is split into full files without
    being sorted or processed by a single task.
    """
    table.recover()
    window = Window.partitionBy(*table.partition_by)
    has_excess_files = row_count().over(window) > ceil(
        F.sum("rows").over(window) / rows_per_file
    )
    has_oversized_file = F.max("rows").over(window) > rows_per_file
    row_offset = F.sum("rows").over(window.orderBy("file_uri")) - col("rows")
    files_to_compact = Lookup.stored(
        list_data_files(table)
        .withColumns(
            {"is_due": has_excess_files | has_oversized_file, "rows_before": row_offset}
        )
        .filter("is_due")
    )
    file_no = floor((col("rows_before") + col("row_index")) / rows_per_file)
    rows_to_compact = table.read_with_positions(
        table.partitions_of(files_to_compact.rows)
    )
    offsets = files_to_compact.part(lambda df: df.select("file_uri", "rows_before"))
    rows_with_file_no = offsets.join_to(rows_to_compact, ["file_uri"]).select(
        *table.schema.names, file_no.alias("file_no")
    )

    def create_writer(df: DataFrame) -> DataFrameWriter:
        repartitioned = df.repartition(*table.partition_by, "file_no").drop("file_no")
        return repartitioned.write.option("maxRecordsPerFile", rows_per_file)

    table.rewrite(rows_with_file_no, layout=create_writer)
