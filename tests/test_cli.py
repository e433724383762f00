"""End-to-end tests for every CLI command, run in site lifecycle order."""

from dataclasses import fields
from datetime import date, datetime
from uuid import uuid4

import pytest

from tests.builders import (
    at,
    column,
    make_event,
    make_df,
    land,
    make_json_line,
    list_parquet_files,
)
from yieldlab.cli import main
from yieldlab.deployment import StorageLocations, Site
from yieldlab.schema import FAMILY_CHANGE_SCHEMA, JOURNAL_SCHEMA, RESEND_SCHEMA
from yieldlab.streaming.chips import ChipSessions
from yieldlab.streaming.repairs import RejectResendMatcher


@pytest.fixture
def site_file(tmp_path):
    settings = [
        f'database = "db_{uuid4().hex}"',
        'approved_fabs = ["North", "South"]',
        'families = [["K1", "Kite", "2020"]]',
        "[locations]",
        *(
            f'{field.name} = "{tmp_path / field.name}"'
            for field in fields(StorageLocations)
        ),
    ]
    path = tmp_path / "site.toml"
    path.write_text("\n".join(settings))
    return path


@pytest.fixture
def site(spark, site_file):
    return Site.from_file(spark, site_file)


@pytest.fixture
def run(spark, site_file, monkeypatch):
    monkeypatch.setattr("yieldlab.cli.build_session", lambda: spark)
    return lambda *args: main(["--site", str(site_file), *map(str, args)])


@pytest.fixture
def parquet(spark, tmp_path):
    def write(schema, *rows):
        path = str(tmp_path / uuid4().hex)
        make_df(spark, rows, schema).write.parquet(path)
        return path

    return write


def test_full_loads_and_reports(spark, site, run, parquet, tmp_path, capsys):
    run(
        "land",
        parquet(
            JOURNAL_SCHEMA, make_event(tested_at=datetime(2025, 12, 1), passed=False)
        ),
    )
    run("curate")
    run("daily", "--retries", 0)
    assert "|North|1    |0.0      |" in capsys.readouterr().out
    run("report", "repeat_failure_chips", "min_failures=1")
    assert "K1-1" in capsys.readouterr().out
    run("rebuild")
    run("sql", "SELECT family FROM daily_yield_summary")
    assert "Kite" in capsys.readouterr().out

    land(tmp_path / "raw", date(2025, 12, 5), [make_json_line(event_id="late")])
    run("backfill", "2025-12-01", "2025-12-02")
    with pytest.raises(FileExistsError):
        run("build-gold")
    run("build-gold", "--replace")
    assert column(spark.table(site.gold_name), "total_tests") == [2]


def test_incremental_loads_and_maintenance(spark, site, run, parquet, tmp_path):
    for day in (1, 2):
        lines = [
            make_json_line(event_id=f"e{day}"),
            make_json_line(event_id="lower", fab="north"),
        ]
        land(tmp_path / "raw", date(2025, 12, day), lines)
        run("load-new")
        run("refresh-gold", date(2025, 12, day))
        assert column(spark.table(site.gold_name), "total_tests") == [day]

    run("compact-dead-letters", tmp_path / "fewer")
    run("replay-dead-letters", tmp_path / "fewer")
    run("compact")
    assert len(list_parquet_files(site.locations.curated)) == 1
    sent_at = datetime(2025, 12, 3)
    resends = parquet(
        RESEND_SCHEMA, make_event(resend_id=1, withdrawn=True, sent_at=sent_at)
    )
    run("preview-resends", resends)
    assert site.curated.read().count() == 4
    run("merge-resends", resends)
    change = {"chip_type": "K1", "family": "Koi", "change_id": 1, "changed_at": sent_at}
    run("edit-families", parquet(FAMILY_CHANGE_SCHEMA, change), tmp_path / "families")
    curated_df = spark.table(site.curated_name)
    assert column(curated_df, "event_id") == ["e2", "lower", "lower"]
    assert column(curated_df, "family") == ["Koi"] * 3


def test_run_history_and_rejected_records(site, run, tmp_path, capsys):
    # The second line is synthetic, deliberately malformed JSON.
    land(tmp_path / "raw", date(2025, 12, 1), [make_json_line(socket=4), "{cut off"])
    run("add-fields", "--columns", "socket bigint", "operator_id=operator")
    run("daily", "--retries", 0)
    assert column(site.curated.read(), "socket") == [4]
    capsys.readouterr()
    (result_id,) = column(site.run_history.read(), "result_id")
    for command, expected in (
        ("runs", result_id),
        (f"fetch {result_id}", "North"),
        ("evidence", "{cu"),
    ):
        run(*command.split())
        assert expected in capsys.readouterr().out


def test_delivery_validation_and_retention(spark, site, run, tmp_path):
    for day, lines in enumerate(
        (
            [make_json_line()],
            [make_json_line(), make_json_line(fab=None)],
            [make_json_line()],
        ),
        1,
    ):
        land(tmp_path / "raw", date(2025, 12, day), lines)
    run("check-deliveries", "2025-12-03")
    assert column(spark.table(site.curated_name), "day") == [1]
    run("release", "2025-12-02")
    assert column(spark.table(site.curated_name), "day") == [1, 2]
    run("archive", tmp_path / "archive", "2026-03-01")
    assert spark.table(site.curated_name).isEmpty()
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 2


def test_streaming_processes_all_available_data(spark, site, run, tmp_path):
    for day in (1, 2):
        land(
            tmp_path / "raw",
            date(2025, 12, day),
            [make_json_line(timestamp=at(days=day))],
        )
        run("stream", "curation")
        assert spark.table(site.curated_name).count() == day
    run("stream", "gold")
    assert spark.table(site.gold_name).count() == 2
    run("stream", "sessions")
    assert ChipSessions(spark, f"{site.locations.results}/sessions").read().count() == 2


def test_streaming_repairs(spark, site, run, parquet, tmp_path):
    land(tmp_path / "raw", date(2025, 12, 1), [make_json_line(measurement=None)])
    resends = parquet(
        RESEND_SCHEMA, make_event(resend_id=1, sent_at=datetime(2025, 12, 3))
    )
    run("stream", "repairs", "--resends", resends)
    matcher = RejectResendMatcher(spark, f"{site.locations.results}/repairs")
    assert column(matcher.read(), "repairs") == [1]


@pytest.mark.parametrize(
    "subject",
    [
        "inventory",
        "schema-drift",
        "counts",
        "rejects",
        "sensors",
        "columns",
        "event-ids",
    ],
)
def test_inspects_raw_files_before_load(run, tmp_path, subject):
    land(tmp_path / "raw", date(2025, 12, 1), [make_json_line(), make_json_line()])
    run("inspect", subject)
    reports = [
        path.read_text().splitlines() for path in (tmp_path / "results").rglob("*.csv")
    ]
    assert max(map(len, reports)) > 1
    assert not (tmp_path / "curated").exists()


@pytest.mark.parametrize(
    ("old", "new"), [("gold =", "gild ="), ('["North", "South"]', '"North"')]
)
def test_rejects_invalid_site_config(spark, site_file, old, new):
    site_file.write_text(site_file.read_text().replace(old, new))
    with pytest.raises(ValueError):
        Site.from_file(spark, site_file)
