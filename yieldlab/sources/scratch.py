"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and has a known size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from yieldlab.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_session_dir(spark: SparkSession, shared: str) -> str:
    return Location(spark, shared).new_folder_until_exit("yieldlab").path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, deleted when the scope or application exits."""
    parent_dir = _scratch_scope.get() or _get_session_dir(spark, get_shared_dir(spark))
    return f"{parent_dir}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this block on exit. Intended for long-running jobs."""
    session_dir = Location(spark, _get_session_dir(spark, get_shared_dir(spark)))
    with session_dir.new_folder_until_done() as scope_dir:
        token = _scratch_scope.set(scope_dir.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _store(df, new_scratch_path(df.sparkSession, "table"), "snappy")


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` uncompressed, so the returned byte count estimates its in-memory size."""
    path = new_scratch_path(df.sparkSession, "table")
    return _store(df, path, "none"), Location(df.sparkSession, path).size()


def _store(df: DataFrame, path: str, compression: str) -> DataFrame:
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
