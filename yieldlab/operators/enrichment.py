"""Enrichment of valid tests with the chip family, event timestamp and event date."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yieldlab.functions.evaluation import evaluate_once
from yieldlab.functions.times import parse_timestamp
from yieldlab.operators.lookups import Lookup
from yieldlab.schema import FAMILY_SCHEMA
from yieldlab.sources.literals import create_literal_df


def build_family_lookup(
    spark: SparkSession, rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Build a lookup table from (chip_type, family, launch_year) rows defined in code."""
    return create_literal_df(spark, rows, FAMILY_SCHEMA)


def with_family(tests: DataFrame, families: DataFrame) -> DataFrame:
    """Look up ``family`` and ``launch_year`` by chip type; both are null for an unknown type."""
    lookup = Lookup.checked(families.select(*FAMILY_SCHEMA.names), "chip_type")
    return lookup.join_to(tests.drop("family", "launch_year"), ["chip_type"], "left")


def with_event_time(tests: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``event_date`` in UTC; both are null if the timestamp fails to parse."""
    parsed = tests.withColumn(
        "event_ts", evaluate_once(parse_timestamp(col("timestamp")))
    )
    return parsed.withColumn("event_date", col("event_ts").cast("date"))


def enrich(tests: DataFrame, families: DataFrame) -> DataFrame:
    """Add the event time and chip family columns required by the curated schema."""
    return with_family(with_event_time(tests), families)
