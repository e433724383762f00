"""Test streaming jobs, restarting the query for each delivery and replaying each micro-batch."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    FABS,
    START,
    at,
    column,
    make_event,
    families,
    make_df,
    land,
    make_json_line,
    make_loader,
)
from tests.compare import assert_rows_equal
from yieldlab.operators.enrichment import with_event_time
from yieldlab.operators.validation import standard_rules
from yieldlab.schema import RAW_SCHEMA, RESEND_SCHEMA
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.partitioned import gold_table
from yieldlab.streaming.chips import ChipSessions, RepeatFailureAlerts
from yieldlab.streaming.ingest import DistinctTests, start_curation
from yieldlab.streaming.repairs import RejectResendMatcher
from yieldlab.streaming.runner import Runner
from yieldlab.streaming.yields import YieldAlerts, start_gold_upsert


class StreamInput:
    def __init__(self, spark, input_dir, schema=RAW_SCHEMA):
        input_dir.mkdir()
        self.spark = spark
        self.path = str(input_dir)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, *rows):
        make_df(self.spark, rows, self.schema).write.parquet(self.path, mode="append")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInput(spark, tmp_path / "inbox")


@pytest.fixture
def run(tmp_path):
    """Return a helper that runs a job, deletes its last commit and reruns it to replay that batch."""
    checkpoint = tmp_path / "checkpoint"

    def run_twice(start_query, *args):
        start_query(*args, Runner(str(checkpoint))).awaitTermination()
        last_batch_id = max(
            int(path.name) for path in checkpoint.glob("commits/[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (checkpoint / "commits" / name).unlink(missing_ok=True)
        start_query(*args, Runner(str(checkpoint))).awaitTermination()

    return run_twice


def minute_timestamps(*offsets):
    return [START + timedelta(minutes=offset) for offset in offsets]


def test_curation_writes_each_line_exactly_once(spark, run, tmp_path):
    loader = make_loader(spark, tmp_path)
    landing = LandingZone(spark, str(tmp_path / "raw"))
    for day in (1, 2):
        land(
            tmp_path / "raw",
            date(2025, 12, day),
            [make_json_line(), make_json_line(), make_json_line(fab=None)],
        )
        run(start_curation, landing.read_stream(), loader)
    assert column(loader.curated.read(), "day") == [1, 1, 2, 2]
    assert column(loader.dead_letters.read(), "day") == [1, 2]


def test_late_event_updates_daily_aggregate_in_gold_table(spark, inbox, run, tmp_path):
    gold = gold_table(spark, str(tmp_path / "gold"))
    for batch in (
        [make_event(), make_event(fab="South")],
        [make_event(passed=False, measurement=0.9, day=9)],
    ):
        inbox.deliver(*batch)
        run(start_gold_upsert, with_event_time(inbox.stream), families(spark), gold)
    expected = [
        ("North", "K1", "Kite", 2, 50.0, 0.8, date(2025, 12, 1)),
        ("South", "K1", "Kite", 1, 100.0, 0.7, date(2025, 12, 1)),
    ]
    assert_rows_equal(gold.read().collect(), expected)


def test_late_failure_can_trigger_yield_alert(spark, inbox, run, tmp_path):
    alerts = YieldAlerts(spark, str(tmp_path / "alerts"))
    inbox.deliver(
        *[make_event()] * 8,
        *[make_event(passed=False)] * 2,
        make_event(timestamp=at(days=30)),
    )
    run(alerts.start, with_event_time(inbox.stream))
    assert alerts.read().filter("alert").isEmpty()
    inbox.deliver(make_event(passed=False))
    run(alerts.start, with_event_time(inbox.stream))
    assert column(alerts.read().filter("alert"), "window_start") == minute_timestamps(
        *range(300, 601, 60)
    )


def test_deduplicates_across_restarts(spark, inbox, run, tmp_path):
    distinct_tests = DistinctTests(spark, str(tmp_path / "distinct"))
    undated = make_event(timestamp=None, measurement=0.1)
    for batch in (
        [make_event(), make_event(), undated],
        [make_event(day=9), make_event(measurement=0.9), undated],
    ):
        inbox.deliver(*batch)
        run(distinct_tests.start, with_event_time(inbox.stream))
    assert column(distinct_tests.read(), "measurement") == [0.1, 0.7, 0.9]


def test_alert_triggers_on_third_failure_and_updates_on_further_failures(
    spark, inbox, run, tmp_path
):
    alerts = RepeatFailureAlerts(spark, str(tmp_path / "alerts"))
    for offsets in ((20, 20), (40,), (10, 50)):
        inbox.deliver(
            *(
                make_event(passed=False, timestamp=at(minutes=offset))
                for offset in offsets
            )
        )
        run(alerts.start, with_event_time(inbox.stream))
    chip = ("K1-1", "K1", "North")
    initial = (*chip, 3, *minute_timestamps(20, 40, 40))
    updated = (*chip, 5, *minute_timestamps(10, 20, 50))
    assert_rows_equal(alerts.history().collect(), [(*initial, 1), (*updated, 2)])
    assert_rows_equal(alerts.read().collect(), [updated])


def test_late_event_merges_two_sessions(spark, inbox, run, tmp_path):
    sessions = ChipSessions(spark, str(tmp_path / "sessions"))
    inbox.deliver(
        *(make_event(timestamp=at(minutes=offset)) for offset in (-30, 30, 61, -99_999))
    )
    run(sessions.start, with_event_time(inbox.stream))
    assert sessions.read().count() == 4
    inbox.deliver(make_event(timestamp=at(minutes=0), passed=False))
    run(sessions.start, with_event_time(inbox.stream))
    expected = [
        ("North", "K1-1", *minute_timestamps(-99_999, -99_999), 1, 0),
        ("North", "K1-1", *minute_timestamps(-30, 30), 3, 1),
        ("North", "K1-1", *minute_timestamps(61, 61), 1, 0),
    ]
    assert_rows_equal(sessions.read().collect(), expected)


def test_rejects_and_resends_match_in_either_order(spark, inbox, run, tmp_path):
    def make_resend(resend_id, event_id, day, **fields):
        return make_event(
            resend_id=resend_id,
            event_id=event_id,
            sent_at=datetime(2025, 12, day),
            **fields,
        )

    resends = StreamInput(spark, tmp_path / "resends", RESEND_SCHEMA)
    matcher = RejectResendMatcher(spark, str(tmp_path / "repairs"))
    inbox.deliver(
        make_event(event_id="first", fab=None), make_event(event_id="never", fab=None)
    )
    resends.deliver(make_resend(1, "second", 1))
    run(matcher.start, inbox.stream, resends.stream, standard_rules(FABS))
    inbox.deliver(make_event(event_id="second", fab=None))
    resends.deliver(
        make_resend(1, "second", 1),
        make_resend(2, "first", 7),
        make_resend(3, "never", 8),
        make_resend(4, "never", 2, withdrawn=True),
    )
    run(matcher.start, inbox.stream, resends.stream, standard_rules(FABS))
    landing_date = date(2025, 12, 1)
    expected = [
        ("first", landing_date, 1, datetime(2025, 12, 7)),
        ("second", landing_date, 1, datetime(2025, 12, 1)),
        ("never", landing_date, 0, None),
    ]
    assert_rows_equal(matcher.read().collect(), expected)


def test_multi_year_batch_still_filters_out_of_range_sessions(spark, tmp_path):
    def make_sessions(years):
        starts = [datetime(year, 6, 1) for year in years]
        rows = [{"started_at": start, "ended_at": start} for start in starts]
        return make_df(spark, rows, "started_at timestamp_ntz, ended_at timestamp_ntz")

    years = range(1970, 2020)
    is_near = ChipSessions(spark, str(tmp_path))._is_near(make_sessions(years))
    assert make_sessions([1960, *years, 2025]).filter(is_near).count() == len(years)
