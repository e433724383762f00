"""Utilities for replaying historical data through a streaming job in arrival order."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from yieldlab.sources.files import PARQUET_OPTIONS
from yieldlab.sources.line_archive import restore_landing
from yieldlab.sources.scratch import new_scratch_path
from yieldlab.streaming.runner import Runner

# Small row groups let multiple tasks read a single file in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class ReplaySource:
    """Historical data to replay, with its arrival date expression and delivery function.

    ``deliver`` receives the history with a zero-based ``delivery`` column and yields a streaming
    DataFrame after making each delivery available.
    """

    history: DataFrame
    arrival_date: Column
    deliver: Callable[[DataFrame], Iterator[DataFrame]]


def as_parquet_files(history: DataFrame) -> Iterator[DataFrame]:
    """Write all deliveries in one pass, then yield streams that each include one more partition."""
    spark = history.sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    writer = history.write.options(**PARQUET_OPTIONS).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(source_dir, partitionBy="delivery")
    reader = spark.readStream.schema(history.drop("delivery").schema)
    for num_delivered in count(1):
        partition_values = ",".join(map(str, range(num_delivered)))
        yield reader.parquet(f"{source_dir}/delivery={{{partition_values}}}")


def as_landed_files(archive: DataFrame) -> Iterator[DataFrame]:
    """Restore archived raw lines as landing zone files, yielding a stream after each delivery."""
    landing_dir = new_scratch_path(archive.sparkSession, "raw")
    for delivery in count():
        yield restore_landing(
            archive.filter(col("delivery") == delivery), landing_dir
        ).read_stream()


def replay(
    start_query: Callable[..., StreamingQuery],
    *sources: ReplaySource,
    deliveries: int = 3,
) -> None:
    """Deliver the sources in equal date ranges, running ``start_query(*streams, runner)`` after each.

    Each run resumes from the previous run's checkpoint, as a scheduled job would.
    """
    day_dfs = [
        source.history.select(unix_date(source.arrival_date).alias("day"))
        for source in sources
    ]
    min_day, max_day = (
        reduce(DataFrame.union, day_dfs).agg(F.min("day"), F.max("day")).first()
    )
    if min_day is None:
        return

    def iter_streams(source: ReplaySource) -> Iterator[DataFrame]:
        elapsed_days = unix_date(source.arrival_date) - min_day
        delivery_index = floor(elapsed_days * deliveries / (max_day - min_day + 1))
        return islice(
            source.deliver(source.history.withColumn("delivery", delivery_index)),
            deliveries,
        )

    runner = Runner(new_scratch_path(day_dfs[0].sparkSession, "checkpoint"))
    for streams in zip(*map(iter_streams, sources), strict=True):
        start_query(*streams, runner).awaitTermination()
