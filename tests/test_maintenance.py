"""Tests that table maintenance jobs are idempotent and rewrite only the affected partitions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    FABS,
    at,
    column,
    curated,
    make_event,
    make_df,
    land,
    make_json_line,
    make_loader,
    list_parquet_files,
)
from tests.compare import assert_rows_equal
from yieldlab.plans import backlog, corrections
from yieldlab.plans.compaction import compact, list_data_files
from yieldlab.plans.curation import reload_all
from yieldlab.plans.deliveries import DeliveryQualityGate
from yieldlab.plans.gold import refresh_gold
from yieldlab.plans.incremental import IncrementalLoad
from yieldlab.plans.retention import archive_expired, archive_table
from yieldlab.reports.yields import daily_yield_summary
from yieldlab.schema import FAMILY_CHANGE_SCHEMA, RESEND_SCHEMA
from yieldlab.sources.batch_log import BatchLog
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.partitioned import PartitionedTable, gold_table

STORED_EVENTS = [
    make_event(event_id="a"),
    make_event(event_id="a"),
    make_event(event_id="b", timestamp=at(days=1)),
    make_event(event_id="c", timestamp=at(days=8), chip_type="M2"),
]


@pytest.fixture
def loader(spark, tmp_path):
    loader = make_loader(spark, tmp_path)
    loader.curated.overwrite(curated(spark, STORED_EVENTS))
    return loader


def list_dec_9_files(table):
    return {name for name in list_parquet_files(table.path) if "2025-12-09" in name}


def test_backfill_overwrites_only_its_date_range(spark, loader):
    table = loader.curated
    untouched_files = list_dec_9_files(loader.curated)
    tests_df = curated(
        spark,
        [make_event(event_id="late"), make_event(event_id="x", timestamp=at(days=8))],
    )
    for _ in range(2):
        corrections.backfill(table, tests_df, date(2025, 12, 1), date(2025, 12, 7))
        assert column(table.read(), "event_id") == ["c", "late"]
    assert list_dec_9_files(table) == untouched_files


def make_resend(resend_id, sent_on=3, withdrawn=None, **overrides):
    sent_at = datetime(2025, 12, sent_on)
    return make_event(
        resend_id=resend_id, sent_at=sent_at, withdrawn=withdrawn, **overrides
    )


def stop(*_, **__):
    raise InterruptedError


def test_merge_resends_upserts_moves_and_deletes_rows(spark, loader):
    resends = [
        make_resend(9, sent_on=2, event_id="a"),
        make_resend(1, event_id="a"),
        make_resend(2, event_id="a", fab="South"),
        make_resend(3, event_id="b", withdrawn=True, fab=None),
        make_resend(4, event_id="new", timestamp=None),
        make_resend(5, event_id="c", measurement=-1.0),
    ]
    table = loader.curated
    untouched_files = list_dec_9_files(loader.curated)
    for _ in range(2):
        corrections.merge_resends(loader, make_df(spark, resends, RESEND_SCHEMA))
        assert_rows_equal(
            table.read().select("event_id", "fab", "resend_id").collect(),
            [("a", "South", 2), ("c", "North", None), ("new", "North", 4)],
        )
        assert column(loader.dead_letters.read(), "event_id") == ["c"]
    assert list_dec_9_files(table) == untouched_files


def test_corrections_are_not_overwritten_by_stale_resends_or_loads(spark, tmp_path):
    loader = make_loader(spark, tmp_path)
    landing = LandingZone(spark, str(tmp_path / "raw"))
    day = date(2025, 12, 1)
    land(
        tmp_path / "raw", day, [make_json_line(event_id=event_id) for event_id in "abc"]
    )
    latest_resends = [
        make_resend(1, 9, event_id="a", measurement=9.0),
        make_resend(2, 9, True, event_id="b"),
    ]
    stale_resends = [
        make_resend(3, 5, event_id="a", measurement=5.0),
        make_resend(4, 5, event_id="b"),
    ]
    corrections.merge_resends(loader, make_df(spark, latest_resends, RESEND_SCHEMA))
    for job in (
        IncrementalLoad(landing, loader).run,
        lambda: corrections.merge_resends(
            loader, make_df(spark, stale_resends, RESEND_SCHEMA)
        ),
        lambda: corrections.backfill_files(landing, loader, day, day),
        lambda: reload_all(landing, loader),
    ):
        job()
        stored_df = loader.curated.read().select("event_id", "measurement", "resend_id")
        assert_rows_equal(stored_df.collect(), [("a", 9.0, 1), ("c", 0.7, None)])


def test_family_updates_rewrite_only_affected_partitions(spark, loader, tmp_path):
    change = {
        "chip_type": "K1",
        "family": "Koi",
        "change_id": 1,
        "changed_at": datetime(2026, 1, 1),
    }
    table = loader.curated
    untouched_files = list_dec_9_files(loader.curated)
    changes_df = make_df(spark, [change], FAMILY_CHANGE_SCHEMA)
    lookup_df = corrections.update_families(
        table, loader.families, changes_df, str(tmp_path / "new")
    )
    assert_rows_equal(
        lookup_df.collect(), [("K1", "Koi", None), ("M2", "Moth", "2022")]
    )
    assert column(table.read(), "family") == ["Koi", "Koi", "Koi", "Moth"]
    assert list_dec_9_files(table) == untouched_files


def test_gold_refresh_matches_full_rebuild(spark, tmp_path):
    gold = gold_table(spark, str(tmp_path / "gold"))
    gold.overwrite(daily_yield_summary(curated(spark, STORED_EVENTS)))
    untouched_files = list_dec_9_files(gold)
    new_events = [make_event(passed=False), make_event(timestamp=None)]
    tests_df = curated(spark, STORED_EVENTS + new_events)
    for _ in range(2):
        refresh_gold(gold, tests_df, curated(spark, new_events))
        assert_rows_equal(
            gold.read().collect(), daily_yield_summary(tests_df).collect()
        )
    assert list_dec_9_files(gold) == untouched_files


def test_compaction_minimizes_file_count_and_preserves_rows(spark, loader):
    table = loader.curated
    for batch_size in (1, 7, 1):
        table.append(
            curated(
                spark, [make_event(event_id=f"n{index}") for index in range(batch_size)]
            )
        )
    original_rows = table.read().collect()
    untouched_files = list_dec_9_files(table)
    compact(table, rows_per_file=4)
    assert_rows_equal(table.read().collect(), original_rows)
    first_day_files_df = list_data_files(table).filter(
        col("event_date") == date(2025, 12, 1)
    )
    assert column(first_day_files_df, "rows") == [3, 4, 4]
    assert list_dec_9_files(table) == untouched_files

    compacted_files = list_parquet_files(table.path)
    compact(table, rows_per_file=4)
    assert list_parquet_files(table.path) == compacted_files


def test_interrupted_compaction_preserves_rows(spark, loader, monkeypatch):
    table = loader.curated
    table.append(curated(spark, STORED_EVENTS))
    original_rows = table.read().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", stop)
        compact(table)
    assert_rows_equal(table.read().collect(), original_rows)
    compact(table)
    assert_rows_equal(table.read().collect(), original_rows)
    assert len(list_parquet_files(table.path)) == 3


def test_dead_letter_replay_is_idempotent(spark, loader):
    dead_letters = [
        make_event(event_id="mended", chip_id=" k1-1", fab="NORTH "),
        make_event(event_id="mended", chip_id="k1-1"),
        make_event(event_id="hopeless", chip_id="k1-1", measurement=None),
        make_event(event_id="not ascii", chip_id="ſ1-1"),
    ]
    for _ in range(2):
        backlog.replay_dead_letters(make_df(spark, dead_letters * 2), loader, FABS)
        assert column(loader.curated.read(), "event_id") == [
            "a",
            "a",
            "b",
            "c",
            "mended",
        ]
        assert column(loader.dead_letters.read(), "chip_id") == ["k1-1", "ſ1-1"]


def test_interrupted_archival_recovers_without_data_loss_or_duplicates(
    spark, loader, tmp_path, monkeypatch
):
    table = loader.curated
    untouched_files = list_dec_9_files(loader.curated)
    undated_events = [
        make_event(event_id=f"u{day}", timestamp=None, day=day) for day in (1, 2)
    ]
    table.append(curated(spark, undated_events))
    archive = archive_table(table, str(tmp_path / "archive"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "rewrite", stop)
        archive_expired(table, archive, date(2025, 12, 30))
    for _ in range(2):
        archive_expired(table, archive, date(2025, 12, 30))
        assert column(archive.read(), "event_id") == ["a", "a", "u1"]
        assert column(table.read(), "event_id") == ["b", "c", "u2"]
    assert list_dec_9_files(table) == untouched_files


def test_quarantined_delivery_is_published_exactly_once_on_release(
    spark, tmp_path, monkeypatch
):
    gate = DeliveryQualityGate(
        make_loader(spark, tmp_path), str(tmp_path / "gate"), max_rejected_pct=25
    )
    passing_delivery = [make_event()] * 3 + [make_event(fab=None)]
    failing_delivery = [make_event(day=2)] * 2 + [make_event(day=2, fab="")]
    for _ in range(2):
        gate.check(make_df(spark, passing_delivery + failing_delivery))
        assert column(gate.loader.curated.read(), "day") == [1, 1, 1]
        assert column(gate.loader.dead_letters.read(), "day") == [1, 2]
    with pytest.raises(ValueError):
        gate.release(date(2025, 12, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "write", stop)
        gate.release(date(2025, 12, 2))
    for _ in range(2):
        gate.release(date(2025, 12, 2))
        assert column(gate.loader.curated.read(), "day") == [1, 1, 1, 2, 2]
    assert column(gate.statuses(), "status") == ["published", "released"]
    assert gate.held.read().isEmpty()
