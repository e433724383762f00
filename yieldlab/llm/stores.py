"""Scratch tables for jobs whose intermediate data is as large as the corpus itself."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yieldlab.session import temporary_settings
from yieldlab.sources.files import Location
from yieldlab.sources.scratch import new_scratch_path, scratch_scope

_STEP_SPARK_CONF = {
    # Upstream shuffle files are not needed once a table is written, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2**16,
}
# Rows can be several megabytes, so Parquet must check its buffer size after every row.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def materialize(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = (
        f"{output_dir}/{uuid4().hex}"
        if output_dir
        else new_scratch_path(spark, "table")
    )
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new Parquet directory in bounded memory, even with multi-megabyte rows."""
    with temporary_settings(df.sparkSession, _STEP_SPARK_CONF):
        df.write.options(**_LARGE_ROW_OPTIONS).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Delete scratch tables created in the block on exit, except those in the yielded directory."""
    output_dir = new_scratch_path(spark, "tables")
    with scratch_scope(spark):
        yield output_dir


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to a fully qualified URI that PyArrow can open inside a task."""
    return quote(re.sub("^s3a:", "s3:", Location(spark, path).uri()), safe="/:@")
