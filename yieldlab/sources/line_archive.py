"""Line archives: text files stored as a table of ``file_path``, ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, regexp_replace

from yieldlab.schema import LANDING_COLUMNS
from yieldlab.sources.dead_letters import DeadLetters
from yieldlab.sources.files import percent_decode
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.partitioned import parallel_write


def day_folders() -> dict[str, Column]:
    """Extract year, month and day from an archived file's path, preserving any zero padding."""
    return {
        name: regexp_extract("file_path", rf"{name}=(\d+)/", 1)
        for name in LANDING_COLUMNS
    }


def restore_landing(
    archive_df: DataFrame, path: str, keep_names: bool = False
) -> LandingZone:
    """Append archived raw lines to the date partitions of a landing zone.

    With ``keep_names``, each archived file becomes a ``file=NAME`` partition. Its lines may be
    split across several part files, so that no single task has to write a huge file.
    """
    partition_columns = day_folders()
    if keep_names:
        partition_columns["file"] = _file_name()
    _write_lines(archive_df, partition_columns, path)
    return LandingZone(archive_df.sparkSession, path)


def restore_whole_files(archive_df: DataFrame, path: str) -> LandingZone:
    """Append each archived file to a landing zone as a single-file ``file=NAME`` partition."""
    _write_lines(
        archive_df, {**day_folders(), "file": _file_name()}, path, "repartition"
    )
    return LandingZone(archive_df.sparkSession, path)


def restore_dead_letters(archive_df: DataFrame, path: str) -> DeadLetters:
    """Append archived dead letters to ``path``, with one ``file=NAME`` partition per file."""
    _write_lines(archive_df, {"file": col("file_path")}, path)
    return DeadLetters(archive_df.sparkSession, path)


def archived_path(part_path: Column) -> Column:
    """Map the path of a restored part file to its original path in the archive."""
    return percent_decode(regexp_replace(part_path, "file=([^/]*)/[^/]*$", "$1"))


def aggregate_by_archived_file(parts_df: DataFrame, *keys: str) -> DataFrame:
    """Sum the metrics of restored part files, grouped by archived ``file_path`` and ``keys``."""
    metric_columns = [
        column for column in parts_df.columns if column not in ("file_path", *keys)
    ]
    by_file = parts_df.groupBy(
        archived_path(col("file_path")).alias("file_path"), *keys
    )
    return by_file.agg(*(F.sum(column).alias(column) for column in metric_columns))


def _file_name() -> Column:
    return regexp_replace("file_path", r"^year=\d+/month=\d+/day=\d+/", "")


def _write_lines(
    archive_df: DataFrame,
    partition_columns: dict[str, Column],
    path: str,
    partition_hint: str = "rebalance",
) -> None:
    lines_df = (
        archive_df.withColumns(partition_columns)
        .hint(partition_hint, *partition_columns)
        .sortWithinPartitions(*partition_columns, "file_path", "line_no")
        .select(*partition_columns, "line_text")
    )
    with parallel_write(archive_df.sparkSession):
        lines_df.write.mode("append").partitionBy(*partition_columns).text(path)
