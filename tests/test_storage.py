"""Test partitioned tables, the catalog, saved results, the landing zone and scratch tables."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.builders import (
    at,
    column,
    curated,
    make_event,
    make_df,
    land,
    make_json_line,
    list_parquet_files,
    make_df_with_event_time,
)
from tests.compare import assert_rows_equal
from yieldlab.schema import JOURNAL_SCHEMA
from yieldlab.session import cached, temporary_settings
from yieldlab.sources import scratch
from yieldlab.sources.batch_log import BatchLog, keep_latest_by
from yieldlab.sources.catalog import create_database, register, save_table
from yieldlab.sources.files import Location
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.partitioned import PartitionedTable, curated_table, read_slice
from yieldlab.sources.results import fetch_result, run_sql, save_result


@pytest.fixture
def table(spark, tmp_path):
    """Create a curated table: events a and b on two dates at North, c at South, d undated."""
    rows = [
        make_event(event_id="a"),
        make_event(event_id="b", timestamp=at(days=1)),
        make_event(event_id="c", fab="South"),
        make_event(event_id="d", timestamp="unset"),
    ]
    target_table = curated_table(spark, str(tmp_path / "curated"))
    target_table.overwrite(curated(spark, rows))
    return target_table


@pytest.fixture
def database(spark):
    name = f"db_{uuid4().hex}"
    create_database(spark, name)
    return name


def test_curated_table_is_snappy_parquet_partitioned_by_fab_and_date(table):
    files = sorted(list_parquet_files(table.path))
    assert [str(Path(name).parent) for name in files] == [
        "fab=North/event_date=2025-12-01",
        "fab=North/event_date=2025-12-02",
        "fab=North/event_date=__HIVE_DEFAULT_PARTITION__",
        "fab=South/event_date=2025-12-01",
    ]
    first_column = pq.read_metadata(Path(table.path, files[0])).row_group(0).column(0)
    assert first_column.compression == "SNAPPY"


def test_directory_with_unrelated_files_is_not_overwritten(
    spark, table, database, tmp_path
):
    df = curated(spark, [make_event()])
    with pytest.raises(FileExistsError, match="no part of the table"):
        curated_table(spark, str(tmp_path)).overwrite(df)
    with pytest.raises(FileExistsError, match="no part of the table"):
        save_table(df, f"{database}.gold", table.path, ["event_date"], replace=True)
    assert table.read().count() == 4


def test_read_slice_opens_only_matching_partitions(table):
    for name in list_parquet_files(table.path):
        if not name.startswith("fab=North/event_date=2025-12-02"):
            # Corrupt the file so that any attempt to read it fails the test.
            Path(table.path, name).write_text("not parquet")
    date_range = date(2025, 12, 2), date(2025, 12, 9)
    assert column(read_slice(table, ["North"], *date_range), "event_id") == ["b"]
    assert len(read_slice(table, ["North"], *date_range).inputFiles()) == 1


def test_rewrite_replaces_only_partitions_in_scope(table):
    south_files = {name for name in list_parquet_files(table.path) if "South" in name}
    table.rewrite(table.read().filter("event_id = 'a'"), scope=col("fab") == "North")
    assert column(table.read(), "event_id") == ["a", "c"]
    assert len(list_parquet_files(table.path) - south_files) == 1


def test_partition_values_support_special_characters(spark, tmp_path):
    fabs = ["it's 100%/ok", "a=b\\c", "Süd *"]
    target_table = curated_table(spark, str(tmp_path / "a folder"))
    target_table.overwrite(
        make_df_with_event_time(spark, [make_event(fab=fab) for fab in fabs])
    )
    to_delete_df = target_table.read().filter(col("fab") != "Süd *")
    target_table.rewrite(
        to_delete_df.limit(0), scope=target_table.partitions_of(to_delete_df)
    )
    assert column(target_table.read(), "fab") == ["Süd *"]


def test_recover_completes_interrupted_rewrite(table, monkeypatch):
    def delete_partition_and_interrupt(*_):
        for path in Path(table.path).glob("fab=South/*/*.parquet"):
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", delete_partition_and_interrupt)
        table.rewrite(table.read().filter("event_id != 'b'"), scope=lit(True))
    with pytest.raises(RuntimeError, match="unfinished"):
        table.rewrite(table.read())
    table.recover()
    table.append(curated(table.spark, [make_event(event_id="e")]))
    assert column(table.read(), "event_id") == ["a", "c", "d", "e"]


def test_reregistering_discovers_new_files_and_partitions(spark, table, database):
    name = f"{database}.tests"
    assert register(table, name).count() == 4
    table.append(curated(spark, [make_event(), make_event(timestamp=at(days=5))]))
    files = list_parquet_files(table.path)
    assert register(table, name).count() == register(table, name).count() == 6
    assert list_parquet_files(table.path) == files


def test_reregistering_drops_empty_partitions(spark, table, database):
    name = f"{database}.tests"
    register(table, name)
    table.rewrite(table.read().limit(0), scope=col("fab") == "North")
    assert column(register(table, name), "event_id") == ["c"]
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 1


def test_register_rejects_name_used_by_another_location(
    spark, table, database, tmp_path
):
    register(table, f"{database}.tests")
    with pytest.raises(FileExistsError):
        register(curated_table(spark, str(tmp_path / "other")), f"{database}.tests")


def test_save_table_overwrites_only_when_replace_is_set(spark, database, tmp_path):
    name = f"{database}.saved"
    path = str(tmp_path / "saved")
    north_df, south_df = (
        make_df(spark, [make_event(fab=fab)]) for fab in ("North", "South")
    )
    save_table(north_df, name, path, ["fab"])
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    for conflicting_target in (
        (name, str(tmp_path / "free")),
        (f"{database}.free", path),
    ):
        with pytest.raises(FileExistsError):
            save_table(south_df, *conflicting_target, ["fab"])
    assert column(save_table(south_df, name, path, ["fab"], replace=True), "fab") == [
        "South"
    ]


def test_sql_resolves_qualified_and_unqualified_table_names(
    spark, table, database, tmp_path
):
    register(table, f"{database}.tests")
    sql = f"SELECT count(*) AS n FROM tests JOIN {database}.tests USING (event_id)"
    assert run_sql(spark, sql, database, str(tmp_path / "results")).rows.first().n == 4
    (csv_path,) = (tmp_path / "results").rglob("*.csv")
    assert csv_path.read_text().split() == ["n", "4"]


def test_failing_sql_raises_and_saves_nothing(spark, database, tmp_path):
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT * FROM missing", database, str(tmp_path / "results"))
    assert not (tmp_path / "results").exists()
    assert spark.catalog.currentDatabase() == "default"


def test_saved_result_round_trips(spark, tmp_path):
    texts = [None, "", " padded ", 'a "b", \\c\nd', "ü" * 5000]
    df = make_df_with_event_time(
        spark,
        [make_event(operator_id=text, timestamp=at(seconds=0.25)) for text in texts],
    )
    assert_rows_equal(
        save_result(df, str(tmp_path), "odd").rows.collect(), df.collect()
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", [None, "", " ", "\n", "N", r"\N", r"\\N", "#x", "x"]),
        ("boolean", [None, True]),
    ],
)
def test_single_column_result_preserves_all_rows(spark, tmp_path, kind, values):
    df = make_df(spark, [{"x": value} for value in values], f"x {kind}")
    result = save_result(df, str(tmp_path), "narrow")
    assert Path(result.path) == tmp_path / result.result_id
    assert_rows_equal(
        fetch_result(spark, str(tmp_path), result.result_id).rows.collect(), zip(values)
    )


def test_landing_overwrites_only_date_partitions_in_input(spark, tmp_path):
    def make_records(**timestamps):
        rows = [
            make_event(event_id=event_id, tested_at=time)
            for event_id, time in timestamps.items()
        ]
        return make_df(spark, rows, JOURNAL_SCHEMA)

    landing = LandingZone(spark, str(tmp_path))
    landing.land(
        make_records(old=datetime(2026, 1, 2), kept=datetime(2026, 1, 3), undated=None)
    )
    landing.land(
        make_records(new=datetime(2026, 1, 2, 23, 59, 59, 999999), undated=None)
    )
    assert (tmp_path / "year=2026/month=01/day=02").is_dir()
    assert column(landing.read(), "event_id") == ["kept", "new"]
    assert column(landing.read_undated(), "event_id") == ["undated"]


def test_raw_files_are_listed_recursively(spark, tmp_path):
    land(tmp_path, date(2026, 1, 2), [make_json_line()], "deeper/a b+%20.json")
    assert LandingZone(spark, str(tmp_path)).require_files().collect() == [
        ("year=2026/month=01/day=02/deeper/a b+%20.json", len(make_json_line()) + 1)
    ]


def test_rewriting_batch_overwrites_previous_attempt(spark, tmp_path):
    schema = "event_id string, measurement double"
    log = BatchLog(spark, str(tmp_path / "log"), schema, keep_latest_by(["event_id"]))
    assert log.read().isEmpty()
    for batch_id, measurement in ((0, 1.0), (1, 2.0), (1, 3.0)):
        log.write(make_df(spark, [make_event(measurement=measurement)]), batch_id)
    assert column(log.read(), "measurement") == [1.0, 3.0]
    assert log.current().collect() == [("e1", 3.0)]
    with pytest.raises(ValueError, match="already past"):
        log.write(make_df(spark, []), 0)


def test_long_batch_log_reads_few_files_and_recovers_from_interruptions(
    spark, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    log = BatchLog(
        spark, str(tmp_path / "log"), "k int, n int", keep_latest_by(["k"]), period=8
    )
    for batch_id in range(50):
        batch_df = make_df(
            spark,
            [{"k": batch_id % 3 if batch_id else -1, "n": batch_id}],
            "k int, n int",
        )
        if batch_id in (8, 24):
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(Location, "touch", interrupt)
                log.write(batch_df, batch_id)
            assert column(log.current(), "n") == [
                0,
                batch_id - 3,
                batch_id - 2,
                batch_id - 1,
            ]
        log.write(batch_df, batch_id)
        assert len(log.read().inputFiles()) <= 9
    assert column(log.current(), "n") == [0, 47, 48, 49]
    assert column(log.history(), "n") == list(range(50))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        (uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(uri.removeprefix("file://"))
        assert path.is_file() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_settings_and_cache_state_are_restored_on_exit(spark):
    conf_key = "spark.sql.shuffle.partitions"
    df = spark.range(3)
    original_value = spark.conf.get(conf_key)
    with pytest.raises(InterruptedError), temporary_settings(
        spark, {conf_key: 99}
    ), cached(df):
        with cached(df):
            assert spark.conf.get(conf_key) == "99"
        assert df.is_cached
        raise InterruptedError
    assert spark.conf.get(conf_key) == original_value and not df.is_cached
