"""Helpers for registering databases and tables in the Spark catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldlab.functions.quoting import identifier, quote_literal
from yieldlab.session import temporary_settings
from yieldlab.sources.files import PARQUET_OPTIONS, Location
from yieldlab.sources.partitioned import (
    PartitionedTable,
    parallel_write,
    require_only_table_files,
)

# File statistics cost one listing task per partition, and Spark's planner does not use them.
_WITHOUT_FILE_STATISTICS = {"spark.sql.hive.gatherFastStats": False}


def create_database(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Create a database if it does not exist, at ``path`` or in the warehouse directory."""
    location_clause = f"LOCATION {quote_literal(path)}" if path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(name)} {location_clause}")


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external table over existing Parquet data without reading or copying it."""
    partition_clause = f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
    spark.sql(
        f"CREATE TABLE {identifier(name)} ({schema.toDDL()}) USING parquet "
        f"{partition_clause if partition_by else ''} LOCATION {quote_literal(Location(spark, path).uri())}"
    )


def register(table: PartitionedTable, name: str) -> DataFrame:
    """Create or update an external table's catalog entry and return the table as a DataFrame.

    Adds new columns, partitions and files and drops missing partitions from the catalog before
    returning. The operation is idempotent and does not rewrite data.
    """
    spark = table.spark
    if spark.catalog.tableExists(name):
        _require_location(spark, name, table.path)
        existing_columns = spark.table(name).columns
        if new_fields := [
            field for field in table.schema if field.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {identifier(name)} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
    else:
        create_external_table(spark, name, table.schema, table.path, table.partition_by)
    with temporary_settings(spark, _WITHOUT_FILE_STATISTICS):
        spark.sql(f"REPAIR TABLE {identifier(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Save ``df`` as an external Snappy Parquet table and read it back from the catalog.

    Raises ``FileExistsError`` if the table exists or ``path`` has data, unless ``replace`` is set.
    """
    spark = df.sparkSession
    if not replace and (
        spark.catalog.tableExists(name) or Location(spark, path).names()
    ):
        raise FileExistsError(f"Table {name} or its location {path} already exists")
    require_only_table_files(Location(spark, path), partition_by)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    with parallel_write(spark), temporary_settings(spark, _WITHOUT_FILE_STATISTICS):
        df.write.saveAsTable(
            name,
            format="parquet",
            mode="overwrite" if replace else "errorifexists",
            partitionBy=list(partition_by),
            path=path,
            partitionOverwriteMode="static",
            **PARQUET_OPTIONS,
        )
    return spark.table(name)


def _require_location(spark: SparkSession, name: str, path: str) -> None:
    details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {identifier(name)}")
    registered_path = details_df.filter("col_name = 'Location'").first()["data_type"]
    if Location(spark, registered_path).uri() != Location(spark, path).uri():
        raise FileExistsError(
            f"Table {name} is already registered at {registered_path}"
        )
