"""Tests for full and incremental loads, including failure recovery and reruns."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    at,
    column,
    curated,
    make_event,
    land,
    make_json_line,
    make_loader,
    list_parquet_files,
    simulate_uncommitted_job,
)
from tests.compare import assert_rows_equal
from yieldlab.operators.added_fields import AddedFields
from yieldlab.plans import daily
from yieldlab.plans.compaction import compact
from yieldlab.plans.corrections import backfill_files
from yieldlab.plans.curation import LoadCounts, reload_all
from yieldlab.plans.incremental import IncrementalLoad
from yieldlab.plans.reporting import TABLE_REPORTS, run_report
from yieldlab.schema import CURATED_COLUMNS
from yieldlab.sources.catalog import create_database, register
from yieldlab.sources.dataset import Dataset
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.partitioned import PartitionedTable
from yieldlab.sources.results import fetch_result
from yieldlab.streaming.ingest import start_curation
from yieldlab.streaming.runner import Runner

FIRST_DAY = date(2025, 12, 1)
SECOND_DAY = date(2025, 12, 2)


@pytest.fixture
def landing(spark, tmp_path):
    """Landing zone with three valid lines (two identical) and three rejects (two malformed)."""
    valid_lines = [
        make_json_line(),
        make_json_line(),
        make_json_line(event_id="e2", fab="South", passed=False),
    ]
    # The last two lines are synthetic corrupt records that parse to the same all-null row.
    land(
        tmp_path / "raw",
        FIRST_DAY,
        [*valid_lines, "", make_json_line(measurement=-1), "{broken", "also broken"],
    )
    return LandingZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def loader(spark, tmp_path):
    return make_loader(spark, tmp_path)


@pytest.fixture
def database():
    return f"db_{uuid4().hex}"


def inject_partial_write_failure(monkeypatch, method_name):
    """Patch a table write method so its next call writes only the North fab's rows, then raises."""
    original_write = getattr(PartitionedTable, method_name)

    def write_partial_then_fail(table, df):
        monkeypatch.undo()
        original_write(table, df.filter("fab = 'North'"))
        raise InterruptedError("stopped")

    monkeypatch.setattr(PartitionedTable, method_name, write_partial_then_fail)


def test_load_counts_reconcile_with_input(landing, loader):
    counts = reload_all(landing, loader)
    assert counts == LoadCounts(
        raw=6, valid=3, rejected=3, rejected_distinct=2, files=1
    )
    assert column(loader.curated.read(), "event_id") == ["e1", "e1", "e2"]
    assert column(loader.dead_letters.read(), "measurement") == [None, -1.0]


def test_full_reload_overwrites_previous_load(spark, landing, loader, tmp_path):
    reload_all(landing, loader)
    land(
        tmp_path / "other",
        SECOND_DAY,
        [make_json_line(event_id="new", timestamp=at(days=1))],
    )
    reload_all(LandingZone(spark, str(tmp_path / "other")), loader)
    assert column(loader.curated.read(), "event_id") == ["new"]


def test_clean_input_creates_no_dead_letter_folder(spark, loader, tmp_path):
    land(tmp_path / "raw", FIRST_DAY, [make_json_line()])
    reload_all(LandingZone(spark, str(tmp_path / "raw")), loader)
    assert not (tmp_path / "dead").exists()


@pytest.mark.parametrize("folder", ["missing", "empty"])
def test_daily_load_without_raw_files_fails_before_writing(
    spark, loader, database, tmp_path, folder
):
    (tmp_path / "empty/year=2025/month=12/day=01").mkdir(parents=True)
    landing = LandingZone(spark, str(tmp_path / folder))
    with pytest.raises(FileNotFoundError):
        daily.daily_load(landing, loader, database, str(tmp_path / "results"))
    assert [path.name for path in tmp_path.iterdir()] == ["empty"]


def test_daily_load_rerun_returns_same_summary(landing, loader, database, tmp_path):
    for _ in range(2):
        run = daily.daily_load(landing, loader, database, str(tmp_path / "results"))
        assert run.summary.rows.collect() == [("South", 1, 0.0), ("North", 2, 100.0)]


def test_retry_recovers_from_partial_write(
    landing, loader, database, tmp_path, monkeypatch
):
    def run_daily_load():
        return daily.daily_load(landing, loader, database, str(tmp_path / "results"))

    inject_partial_write_failure(monkeypatch, "overwrite")
    with pytest.raises(InterruptedError):
        daily.with_retries(run_daily_load, retries=0)
    assert not (tmp_path / "results").exists()
    stale_files = list_parquet_files(loader.curated.path)

    inject_partial_write_failure(monkeypatch, "overwrite")
    daily.with_retries(run_daily_load)
    assert column(loader.curated.read(), "event_id") == ["e1", "e1", "e2"]
    assert stale_files.isdisjoint(list_parquet_files(loader.curated.path))
    assert loader.dead_letters.read().count() == 3 * 2


def test_rebuild_saves_reports_and_gold_table(
    spark, landing, loader, database, tmp_path
):
    run = daily.rebuild(
        landing, loader, database, str(tmp_path / "gold"), str(tmp_path / "out")
    )
    assert column(spark.table(f"{database}.daily_yield_summary"), "total_tests") == [
        1,
        2,
    ]
    assert (tmp_path / "gold/event_date=2025-12-01").is_dir()
    assert len(run.reports) == 4
    for name, saved_report in run.reports.items():
        expected_df = run_report(spark, name, f"{database}.chip_tests")
        assert_rows_equal(saved_report.rows.collect(), expected_df.collect())


@pytest.mark.parametrize(
    "report", ["dedup_events", "late_yield_restatement", "failure_incidents"]
)
def test_additional_reports_run_on_registered_table(spark, odd_dir, report):
    dataset = Dataset(spark, odd_dir)
    table_name = f"{dataset.new_database()}.tests"
    register(dataset.store_curated(), table_name)
    expected_df = TABLE_REPORTS[report](dataset.timed_tests())
    assert_rows_equal(
        run_report(spark, report, table_name).collect(), expected_df.collect()
    )


def test_incremental_runs_read_only_new_files(spark, landing, loader, tmp_path):
    def run_incremental_load():
        batch_counts = IncrementalLoad(landing, loader).run()
        return [counts.raw for counts in batch_counts]

    assert run_incremental_load() == [6]
    land(
        tmp_path / "raw",
        SECOND_DAY,
        [make_json_line(event_id="late")],
        "odd [name]*.json",
    )
    land(tmp_path / "raw", FIRST_DAY, [" "], "blank.json")
    assert run_incremental_load() == [1]
    assert run_incremental_load() == []

    loaded_files_df = loader.ledger.loaded_files()
    expected = [
        ("year=2025/month=12/day=01/events.json", 1, 3, 3, 0),
        ("year=2025/month=12/day=01/blank.json", 2, 0, 0, 0),
        ("year=2025/month=12/day=02/odd [name]*.json", 2, 1, 0, 1),
    ]
    assert_rows_equal(loaded_files_df.collect(), expected)
    full_loader = make_loader(spark, tmp_path / "full")
    reload_all(landing, full_loader)
    incremental_df, reloaded_df = (
        x.curated.read().select(*CURATED_COLUMNS) for x in (loader, full_loader)
    )
    assert_rows_equal(incremental_df.collect(), reloaded_df.collect())


def test_incremental_load_resumes_after_interruption(
    landing, loader, tmp_path, monkeypatch
):
    load = IncrementalLoad(landing, loader, files_per_step=1)
    land(tmp_path / "raw", SECOND_DAY, [make_json_line(event_id="e3")])
    inject_partial_write_failure(monkeypatch, "append")
    with pytest.raises(InterruptedError):
        load.run()
    land(tmp_path / "raw", FIRST_DAY, [make_json_line()], "again.json")
    assert [len(load.run()) for _ in range(3)] == [2, 1, 0]
    assert column(loader.curated.read(), "event_id") == ["e1", "e1", "e1", "e2", "e3"]
    assert loader.dead_letters.read().count() == 2


def test_retry_recovers_from_dead_letter_write_failure(landing, loader, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    with loader.staged(landing.read()) as staged:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(type(loader.dead_letters), "append", fail)
            loader.add(staged, "first")
        assert loader.curated.read().isEmpty() and loader.dead_letters.read().isEmpty()
        counts = loader.add(staged, "first")
    assert loader.curated.read().count() == counts.valid
    assert loader.dead_letters.read().count() == counts.rejected_distinct > 0
    assert (
        sum(row.copies for row in loader.dead_letters.evidence().collect())
        == counts.rejected
    )


def test_retry_of_uncommitted_load_does_not_duplicate_rows(landing, loader):
    with loader.staged(landing.read()) as staged:
        loader.add(staged, "first")
        simulate_uncommitted_job(loader.curated.path)
        simulate_uncommitted_job(loader.dead_letters.path)
        loader.add(staged, "first")
    assert column(loader.curated.read(), "event_id") == ["e1", "e1", "e2"]
    assert loader.dead_letters.read().count() == 2


@pytest.fixture
def jobs(landing, loader, tmp_path):
    runner = Runner(str(tmp_path / "checkpoint"))
    return {
        "reload": lambda: reload_all(landing, loader),
        "load-new": lambda: IncrementalLoad(landing, loader).run(),
        "backfill": lambda: backfill_files(landing, loader, FIRST_DAY, FIRST_DAY),
        "stream": lambda: start_curation(
            landing.read_stream(), loader, runner
        ).awaitTermination(),
    }


@pytest.mark.parametrize(
    "names",
    [
        "load-new backfill load-new",
        "reload backfill stream load-new",
        "stream reload stream",
    ],
)
def test_loads_in_any_order_match_full_reload(jobs, loader, tmp_path, names):
    first_job, *remaining_jobs = names.split()
    jobs[first_job]()
    new_lines = [
        make_json_line(event_id="late"),
        make_json_line(event_id="next", timestamp=at(days=1)),
    ]
    land(tmp_path / "raw", SECOND_DAY, new_lines)
    for name in remaining_jobs:
        jobs[name]()
    assert column(loader.curated.read(), "event_id") == [
        "e1",
        "e1",
        "e2",
        "late",
        "next",
    ]
    assert loader.dead_letters.evidence().count() == 3


def test_interrupted_load_blocks_other_partial_loads(jobs, loader, monkeypatch):
    inject_partial_write_failure(monkeypatch, "append")
    with pytest.raises(InterruptedError):
        jobs["load-new"]()
    with pytest.raises(RuntimeError, match="needs load-new repeated"):
        jobs["backfill"]()
    jobs["reload"]()
    assert jobs["load-new"]() == []
    assert column(loader.curated.read(), "event_id") == ["e1", "e1", "e2"]


def test_incremental_load_rejects_table_with_untracked_rows(spark, jobs, loader):
    loader.curated.overwrite(curated(spark, [make_event()]))
    for _ in range(2):
        with pytest.raises(FileExistsError):
            jobs["load-new"]()


def test_rejected_lines_are_traceable_to_source_file(landing, loader, tmp_path):
    mistyped_line = make_json_line(measurement="0.7", fab=None)
    land(tmp_path / "raw", SECOND_DAY, [mistyped_line, mistyped_line], "a b.json")
    for _ in range(2):
        reload_all(landing, loader)
    first_file = "year=2025/month=12/day=01/events.json"
    second_file = "year=2025/month=12/day=02/a b.json"
    expected = [
        (first_file, "{broken", 1, ["not_json"]),
        (first_file, "also broken", 1, ["not_json"]),
        (first_file, make_json_line(measurement=-1), 1, ["measurement_negative"]),
        (second_file, mistyped_line, 2, ["measurement_mistyped", "fab_not_approved"]),
    ]
    assert_rows_equal(loader.dead_letters.evidence().collect(), expected)


def test_run_history_records_each_daily_run_with_its_summary(
    spark, loader, database, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "raw"))
    results_dir = str(tmp_path / "results")
    history = daily.RunHistory(spark, str(tmp_path / "runs"))

    def run_daily_load(day):
        history.recorded(
            day,
            landing,
            lambda: daily.daily_load(landing, loader, database, results_dir),
        )

    with pytest.raises(FileNotFoundError):
        run_daily_load(FIRST_DAY)
    for day in (FIRST_DAY, SECOND_DAY):
        land(tmp_path / "raw", day, [make_json_line()])
        run_daily_load(day)
    failed_run, *successful_runs = history.read().collect()
    assert failed_run == (FIRST_DAY, "failed", 0, None)
    for file_count, record in enumerate(successful_runs, 1):
        assert (record.status, record.input_files) == ("succeeded", file_count)
        assert fetch_result(spark, results_dir, record.result_id).rows.first() == (
            "North",
            file_count,
            100,
        )


def test_schema_evolution_applies_to_later_loads_and_survives_compaction(
    spark, landing, database, tmp_path
):
    def load_and_register():
        loader = make_loader(spark, tmp_path)
        IncrementalLoad(landing, loader).run()
        register(loader.curated, f"{database}.tests")
        return loader

    create_database(spark, database)
    loader = load_and_register()
    old_files = list_parquet_files(loader.curated.path)
    added_schema = StructType.fromDDL(
        "socket bigint, probe struct<worn: boolean>, samples array<double>"
    )
    loader.state.add_fields(AddedFields(added_schema, {"operator_id": "operator"}))
    with pytest.raises(ValueError, match="another column socket"):
        loader.state.add_fields(AddedFields(StructType.fromDDL("socket string")))
    new_lines = [
        make_json_line(
            operator_id=None,
            operator="x",
            socket=3,
            probe={"worn": True},
            samples=[1, 2.5, 1e2],
        ),
        make_json_line(
            operator_id=None,
            operator=7,
            socket=3.0,
            probe={"worn": "true"},
            samples=["1", 2],
        ),
        make_json_line(operator="x", socket="3", probe="{}", samples={}),
    ]
    land(tmp_path / "raw", SECOND_DAY, new_lines)
    table = load_and_register().curated
    assert old_files < list_parquet_files(table.path)
    expected = [
        ("x", 3, (True,), [1.0, 2.5, 100.0]),
        (None, None, (None,), [None, 2.0]),
        *[("OPR1", None, None, None)] * 4,
    ]
    columns = ["operator_id", *added_schema.names]
    assert_rows_equal(
        spark.table(f"{database}.tests").select(columns).collect(), expected
    )
    compact(table)
    assert_rows_equal(table.read().select(columns).collect(), expected)
