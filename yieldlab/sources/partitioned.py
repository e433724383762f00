"""Hive-style partitioned Parquet tables: the curated tests and the gold summary."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, nullif
from pyspark.sql.types import StringType, StructType

from yieldlab.functions.quoting import identifier, quote_literal, quoted
from yieldlab.operators.joins import join_null_safe, except_distinct
from yieldlab.schema import GOLD_SCHEMA, STORED_SCHEMA, extend_schema
from yieldlab.session import cached, temporary_settings
from yieldlab.sources.files import PARQUET_OPTIONS, WORKING_COPY_OPTIONS, Location
from yieldlab.sources.literals import create_literal_df
from yieldlab.sources.runs import IN_LONG_RUN, rebalance_by_partition, mark_long_runs
from yieldlab.sources.table_state import TableState

# Spark's readers skip names that start with an underscore.
_REWRITES_DIR = "_rewrites"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_STATIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "static"}

# A task that writes long runs touches few partitions, and each open Parquet writer uses memory.
_MAX_OPEN_FILES = 48

# Controls how rows are distributed across tasks and output files.
Layout = Callable[[DataFrame], DataFrameWriter]


def parallel_write(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE coalescing so that small writes to many partitions still use all cores."""
    return temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    )


def unsorted_write(
    spark: SparkSession, open_files: int
) -> AbstractContextManager[None]:
    """Let each task write to up to ``open_files`` partitions without sorting its rows."""
    return temporary_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": open_files + 1}
    )


def require_only_table_files(table_dir: Location, partition_by: Sequence[str]) -> None:
    """Raise if the directory contains non-table files, to avoid overwriting a mistyped path."""
    data_prefix = f"{partition_by[0]}=" if partition_by else "part-"
    for name in table_dir.names():
        if not name.startswith((data_prefix, "_", ".")):
            raise FileExistsError(
                f"{table_dir.path} holds {name}, which is no part of the table"
            )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table that supports one writer at a time.

    ``compression`` applies to new files. Snappy cannot compress random IDs, so prefer "zstd" for
    tables that are rewritten often.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    compression: str = "snappy"

    @property
    def folder(self) -> Location:
        return Location(self.spark, self.path)

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by a predicate on the partition columns.

        Only files in matching partitions are listed or opened.
        """
        if partition_filter is None:
            return self.folder.read_parquet(self.schema)
        return self.folder.read_parquet(
            self.schema, self._folders(partition_filter)
        ).filter(partition_filter)

    def read_with_positions(self, partition_filter: Column | None = None) -> DataFrame:
        """Like ``read``, but add each row's source ``file_uri`` and ``row_index`` in that file."""
        file_uri = col("_metadata.file_path")
        row_index = col("_metadata.row_index")
        if not self._folders(
            lit(True) if partition_filter is None else partition_filter
        ):
            file_uri = lit("")
            row_index = lit(0).cast("long")
        return self.read(partition_filter).withColumns(
            {"file_uri": file_uri, "row_index": row_index}
        )

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a filter for the partitions in ``df`` that can be pushed down to a metastore.

        Collects one key per partition, which is less data than Spark's own file listing.
        """

        def build_in_predicate(column: str, values: Sequence[object]) -> str:
            name = quoted(column)
            dtype = self.schema[column].dataType.simpleString()
            literals = [
                f"CAST({quote_literal(value)} AS {dtype})"
                for value in values
                if value is not None
            ]
            in_clause = f"{name} IN ({', '.join(literals)})" if literals else "false"
            return f"({in_clause} OR {name} IS NULL)" if None in values else in_clause

        values_by_prefix = defaultdict(list)
        for *prefix, leaf_value in df.select(*self.partition_by).distinct().collect():
            values_by_prefix[tuple(prefix)].append(leaf_value)
        predicates = (
            " AND ".join(
                map(build_in_predicate, self.partition_by, [*zip(prefix), values])
            )
            for prefix, values in values_by_prefix.items()
        )
        return expr(" OR ".join(predicates) or "false")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        require_only_table_files(self.folder, self.partition_by)
        self._save(df, "overwrite", "static")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self.recover()
        self._save(df, "append", "static")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by ``keys``, which must include the partition columns."""
        self.recover()
        with cached(df):
            existing_df = self.read(self.partitions_of(df))
            self.rewrite(join_null_safe(existing_df, df, keys, "anti").unionByName(df))

    def rewrite(
        self, df: DataFrame, scope: Column | None = None, layout: Layout | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others matching ``scope``.

        ``df`` may be derived from the table itself; call ``recover`` before reading the table. The
        data is fully staged before any partition is modified, so an interruption loses no data.
        ``layout`` optionally controls how rows are distributed across files.
        """
        if self._unfinished():
            raise RuntimeError(
                f"{self.path} has an unfinished rewrite; call recover() first"
            )
        df = df.drop(IN_LONG_RUN)
        with (self.folder / _REWRITES_DIR).new_folder_until_done() as staging_dir:
            df.write.options(**WORKING_COPY_OPTIONS).parquet(
                (staging_dir / "rows").path
            )
            staged_df = (staging_dir / "rows").read_parquet(df.schema)
            if scope is not None:
                in_scope_df = self.read(scope).select(*self.partition_by)
                except_distinct(in_scope_df, staged_df).write.parquet(
                    (staging_dir / "emptied").path
                )
            with (staging_dir / "publishing").new_marker_until_done():
                self._publish(staging_dir, staged_df, layout)

    def recover(self) -> None:
        """Recover from an interrupted job: commit a partial append or publish a staged rewrite."""
        self.folder.commit_leftovers()
        for staging_dir in self._unfinished():
            self._publish(staging_dir, (staging_dir / "rows").read_parquet(self.schema))
            (staging_dir / "recovered").touch()

    def _folders(self, partition_filter: Column) -> list[str]:
        """List the partition directories that match ``partition_filter``."""
        columns = self.partition_by
        listing = [
            (
                path,
                *(
                    unquote(segment.partition("=")[2])
                    for segment in path.split("/")[-len(columns) :]
                ),
            )
            for path in self.folder.matching("/".join(f"{name}=*" for name in columns))
        ]
        listing_schema = extend_schema(
            StructType(), **dict.fromkeys(["_path", *columns], StringType())
        )
        typed_columns = {
            name: nullif(col(name), lit(_NULL_PARTITION)).cast(
                self.schema[name].dataType
            )
            for name in columns
        }
        partitions_df = (
            create_literal_df(self.spark, listing, listing_schema)
            .withColumns(typed_columns)
            .filter(partition_filter)
        )
        return [path for (path,) in partitions_df.select("_path").collect()]

    def _unfinished(self) -> list[Location]:
        rewrites_dir = self.folder / _REWRITES_DIR
        return [
            staging_dir
            for staging_dir in (rewrites_dir / name for name in rewrites_dir.names())
            if (staging_dir / "publishing").exists()
            and not (staging_dir / "recovered").exists()
        ]

    def _publish(
        self, staging_dir: Location, df: DataFrame, layout: Layout | None = None
    ) -> None:
        if layout is None:
            df = mark_long_runs(df, staging_dir / "rows", self.partition_by)
        self._save(df, "overwrite", "dynamic", layout)
        partition_schema = StructType(
            [self.schema[column] for column in self.partition_by]
        )
        if (
            partitions_to_truncate := (staging_dir / "emptied")
            .read_parquet(partition_schema)
            .collect()
        ):
            self._overwrite_with_nothing(partitions_to_truncate)

    def _overwrite_with_nothing(self, partitions: list[Row]) -> None:
        """Truncate each partition explicitly, as dynamic overwrite skips those with no new rows."""
        view_name = f"table_{uuid4().hex}"
        null_columns = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        with self.folder.quick_listing(), temporary_settings(
            self.spark, _STATIC_OVERWRITE
        ):
            table_df = self.spark.read.schema(self.schema).parquet(self.path)
            if table_df.isEmpty():
                return
            table_df.createTempView(view_name)
            for partition in partitions:
                values = partition.asDict().items()
                spec = ", ".join(
                    f"{identifier(name)} = {quote_literal(value)}"
                    for name, value in values
                )
                self.spark.sql(
                    f"INSERT OVERWRITE {view_name} PARTITION ({spec}) SELECT {null_columns} LIMIT 0"
                )
            self.spark.catalog.dropTempView(view_name)

    def _save(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        layout: Layout | None = None,
    ) -> None:
        writer = (
            layout(df)
            if layout
            else rebalance_by_partition(df, self.partition_by).write
        )
        has_long_runs = IN_LONG_RUN in df.columns
        write_context = (
            unsorted_write(self.spark, _MAX_OPEN_FILES)
            if has_long_runs
            else nullcontext()
        )
        options = {**PARQUET_OPTIONS, "compression": self.compression}
        with parallel_write(self.spark), write_context:
            writer.options(**options, partitionOverwriteMode=overwrite_mode).parquet(
                self.path, mode=mode, partitionBy=list(self.partition_by)
            )


def curated_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of valid, enriched tests by fab and date, including any added fields."""
    schema = StructType(
        [*STORED_SCHEMA, *TableState(spark, path).added_fields().schema]
    )
    return PartitionedTable(spark, path, schema, ("fab", "event_date"))


def read_slice(
    table: PartitionedTable, fabs: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Read the tests for ``fabs`` in an inclusive date range, scanning only matching partitions."""
    return table.read(
        col("fab").isin(list(fabs)) & col("event_date").between(start_date, end_date)
    )


def gold_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily summary table used by dashboards, partitioned by date."""
    return PartitionedTable(spark, path, GOLD_SCHEMA, ("event_date",))
