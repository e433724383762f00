"""Landing zone for raw JSON Lines files, partitioned as ``year=YYYY/month=MM/day=DD``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, regexp_substr

from yieldlab.functions.times import date_partition_columns, format_iso_seconds
from yieldlab.operators.json_lines import LINE_COLUMN, parse_and_diagnose
from yieldlab.schema import EVENT_COLUMNS, EVENT_SCHEMA, LANDING_COLUMNS
from yieldlab.sources.files import Location, escape_glob
from yieldlab.sources.literals import create_empty_df
from yieldlab.sources.partitioned import parallel_write

_LINES_SCHEMA = f"{LINE_COLUMN} string, year int, month int, day int"
_DAY_FOLDER_PATTERN = r"year=(\d+)/month=(\d+)/day=(\d+)"

# Records with a null timestamp have no date partition. The underscore prefix makes loads skip them.
_UNDATED_DIR = "_undated/records"


@dataclass(frozen=True)
class LandingZone:
    """The directory where raw test files are delivered."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """List each non-empty file's relative ``file_path`` and ``bytes`` without reading it."""
        root_dir = Location(self.spark, self.path)
        if not root_dir.exists():
            raise FileNotFoundError(f"The raw location {self.path} does not exist")
        with root_dir.quick_listing():
            listing_df = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
        return listing_df.select(
            root_dir.relative(col("_metadata.file_path")).alias("file_path"),
            col("length").alias("bytes"),
        )

    def count_files(self) -> int:
        """Return the number of raw files, or 0 if the landing zone does not exist."""
        return self.files().count() if Location(self.spark, self.path).exists() else 0

    def require_files(self) -> DataFrame:
        """Return ``files()``, raising ``FileNotFoundError`` if the landing zone is empty."""
        files_df = self.files()
        if files_df.isEmpty():
            raise FileNotFoundError(f"There are no raw files in {self.path}")
        return files_df

    def lines(self, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Read ``line_text``, landing date and ``file_uri`` from the given files (default: all)."""
        paths = [self.path]
        if file_paths is not None:
            paths = [f"{self.path}/{escape_glob(name)}" for name in file_paths]
        with Location(self.spark, self.path).quick_listing():
            text_df = self.spark.read.option("basePath", self.path).text(paths)
        date_columns = [
            (col(name) if name in text_df.columns else lit(None))
            .cast("int")
            .alias(name)
            for name in LANDING_COLUMNS
        ]
        file_uri = col("_metadata.file_path").alias("file_uri")
        return text_df.select(col("value").alias(LINE_COLUMN), *date_columns, file_uri)

    def read(self, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Parse each non-blank line into a row with its source file, raw text and parse errors."""
        return self._parsed(self.lines(file_paths))

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream parsed raw rows from files as they arrive."""
        reader = self.spark.readStream.schema(_LINES_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        lines_df = reader.text(self.path)
        return self._parsed(lines_df.withColumn("file_uri", col("_metadata.file_path")))

    def read_undated(self) -> DataFrame:
        """Read the events that were landed without a timestamp."""
        undated_dir = Location(self.spark, self.path) / _UNDATED_DIR
        if not undated_dir.exists():
            return create_empty_df(self.spark, EVENT_SCHEMA)
        return self.spark.read.json(undated_dir.path, EVENT_SCHEMA)

    def land(self, df: DataFrame, time_column: str = "tested_at") -> None:
        """Write typed records as raw JSON, overwriting only the date partitions they belong to.

        Undated records are appended to a separate directory, skipping those already stored.
        """
        timestamp = col(time_column)
        events_df = df.withColumns(
            {
                "timestamp": format_iso_seconds(timestamp),
                **date_partition_columns(timestamp),
            }
        )
        dated_df = events_df.filter(timestamp.isNotNull()).select(
            *EVENT_COLUMNS, *LANDING_COLUMNS
        )
        writer = dated_df.hint("rebalance", *LANDING_COLUMNS).write.partitionBy(
            *LANDING_COLUMNS
        )
        with parallel_write(self.spark):
            writer.option("partitionOverwriteMode", "dynamic").json(
                self.path, mode="overwrite"
            )
        undated_df = events_df.filter(timestamp.isNull()).select(*EVENT_COLUMNS)
        undated_dir = Location(self.spark, self.path) / _UNDATED_DIR
        if undated_dir.exists():
            undated_dir.commit_leftovers()
            undated_df = undated_df.exceptAll(self.read_undated())
        undated_df.write.json(undated_dir.path, mode="append")

    def _parsed(self, lines_df: DataFrame) -> DataFrame:
        file_path = Location(self.spark, self.path).relative(col("file_uri"))
        return parse_and_diagnose(lines_df, EVENT_SCHEMA).withColumn(
            "file_path", file_path
        )


def day_folder(file_path: Column) -> Column:
    """Extract the ``year=/month=/day=`` partition from a path, or null if it has none."""
    return regexp_substr(file_path, lit(_DAY_FOLDER_PATTERN))


def folder_date(file_path: Column) -> Column:
    """Parse the landing date from a path, or return null if it has none."""
    return regexp_replace(
        day_folder(file_path), _DAY_FOLDER_PATTERN, "$1-$2-$3"
    ).try_cast("date")
