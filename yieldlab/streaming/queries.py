"""Queries that replay a dataset's history through a streaming job and return the output."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yieldlab.functions.times import landing_date
from yieldlab.operators.enrichment import with_event_time
from yieldlab.operators.validation import filter_valid_rows
from yieldlab.plans.queries import create_scratch_loader
from yieldlab.schema import EVENT_COLUMNS
from yieldlab.sources.dataset import Dataset
from yieldlab.sources.landing import folder_date
from yieldlab.sources.partitioned import gold_table
from yieldlab.streaming.chips import ChipSessions, RepeatFailureAlerts
from yieldlab.streaming.ingest import DistinctTests, start_curation
from yieldlab.streaming.repairs import RejectResendMatcher
from yieldlab.streaming.replay import (
    ReplaySource,
    as_landed_files,
    as_parquet_files,
    replay,
)
from yieldlab.streaming.yields import YieldAlerts, start_gold_upsert


def stream_curate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate raw files as they land and return the curated tests and distinct dead-letter rows."""
    dataset = Dataset(spark, data_dir)
    loader = create_scratch_loader(dataset)
    source = ReplaySource(
        dataset.table("landing_lines"), folder_date(col("file_path")), as_landed_files
    )
    replay(lambda raw, runner: start_curation(raw, loader, runner), source)

    def select_with_destination(
        df: DataFrame, destination: str, *extra_cols: str
    ) -> DataFrame:
        destination_col = lit(destination).alias("destination")
        return df.select(
            destination_col,
            *EVENT_COLUMNS,
            landing_date().alias("landing_date"),
            *extra_cols
        )

    curated_df = select_with_destination(
        loader.curated.read(), "curated", "family", "event_date"
    )
    rejected_df = select_with_destination(
        loader.dead_letters.read(), "dead_letter"
    ).distinct()
    return curated_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily metrics from the test event stream and return the resulting gold table."""
    dataset = Dataset(spark, data_dir)
    gold = gold_table(spark, dataset.output("gold"))
    families = dataset.families()
    replay(
        lambda tests, runner: start_gold_upsert(tests, families, gold, runner),
        _build_tests_feed(dataset),
    )
    return gold.read()


def stream_yield_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fab's yield over sliding six-hour windows, with alerts for yield below 80%."""
    dataset = Dataset(spark, data_dir)
    alerts = YieldAlerts(spark, dataset.output("yield-alerts"))
    replay(alerts.start, _build_tests_feed(dataset))
    return alerts.read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed test events with redelivered duplicates removed."""
    dataset = Dataset(spark, data_dir)
    deduplicator = DistinctTests(spark, dataset.output("distinct-tests"))
    replay(deduplicator.start, _build_tests_feed(dataset))
    return deduplicator.read()


def stream_repeat_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each chip that has failed three tests at a fab."""
    dataset = Dataset(spark, data_dir)
    alerts = RepeatFailureAlerts(spark, dataset.output("failure-alerts"))
    replay(alerts.start, _build_tests_feed(dataset))
    return alerts.read()


def stream_chip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chip's test sessions with their length and failure count."""
    dataset = Dataset(spark, data_dir)
    sessions = ChipSessions(spark, dataset.output("sessions"))
    replay(sessions.start, _build_tests_feed(dataset))
    return sessions.read()


def stream_reject_resend_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected test with its count of valid resends within a week."""
    dataset = Dataset(spark, data_dir)
    matcher = RejectResendMatcher(spark, dataset.output("repairs"))
    replay(
        lambda raw, resends, runner: matcher.start(raw, resends, dataset.rules, runner),
        ReplaySource(dataset.raw_tests(), landing_date(), as_parquet_files),
        ReplaySource(
            dataset.table("resent_tests"), col("sent_at").cast("date"), as_parquet_files
        ),
    )
    return matcher.read()


def _build_tests_feed(dataset: Dataset) -> ReplaySource:
    """Build a source that replays raw tests by landing date, emitting valid rows with event time."""

    def deliver_valid_tests(history: DataFrame) -> Iterator[DataFrame]:
        return (
            with_event_time(filter_valid_rows(raw, dataset.rules))
            for raw in as_parquet_files(history)
        )

    return ReplaySource(dataset.raw_tests(), landing_date(), deliver_valid_tests)
