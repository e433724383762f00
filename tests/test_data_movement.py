"""Tests that loads and corrections avoid unnecessary shuffles and writes, using synthetic rows."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnotnull

from tests.builders import (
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
from tests.test_maintenance import make_resend, stop
from yieldlab.operators import key_sets, lookups
from yieldlab.operators.lookups import Lookup
from yieldlab.plans.corrections import backfill_files, merge_resends
from yieldlab.plans.curation import Loader, reload_all
from yieldlab.plans.incremental import IncrementalLoad
from yieldlab.schema import RESEND_SCHEMA
from yieldlab.sources import runs
from yieldlab.sources.landing import LandingZone
from yieldlab.sources.ledger import Ledger
from yieldlab.sources.partitioned import PartitionedTable

DAY = date(2025, 12, 2)
ON_TIME_IDS = [f"{name}{index}" for name in "ab" for index in range(6)]
ALL_IDS = [*ON_TIME_IDS, "late-a", "late-b"]


@pytest.fixture
def landing(spark, tmp_path):
    """Two landing files, each with six on-time events and one late event from the previous day."""
    for name in "ab":
        lines = [
            make_json_line(event_id=key, timestamp=at(days=1))
            for key in ON_TIME_IDS
            if name in key
        ]
        land(
            tmp_path / "raw",
            DAY,
            [*lines, make_json_line(event_id=f"late-{name}")],
            f"{name}.json",
        )
    return LandingZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def loader(spark, tmp_path, monkeypatch):
    """A loader with the small-write path disabled and a long-run threshold of four rows."""
    monkeypatch.setattr(runs, "_SMALL_WRITE_BYTES", 0)
    monkeypatch.setattr(runs, "_LONG_RUN_ROWS", 4)
    return make_loader(spark, tmp_path)


def ids_by_file(table):
    files = [
        pq.ParquetFile(Path(table.path, name)).read()
        for name in list_parquet_files(table.path)
    ]
    assert all(set(file.column_names) <= set(table.schema.names) for file in files)
    return sorted(sorted(file["event_id"].to_pylist()) for file in files)


def test_shuffles_only_rows_outside_long_runs(landing, loader):
    table = loader.curated
    for job in (
        IncrementalLoad(landing, loader).run,
        lambda: table.rewrite(table.read()),
        lambda: reload_all(landing, loader),
    ):
        job()
        assert ids_by_file(table) == [
            ON_TIME_IDS[:6],
            ON_TIME_IDS[6:],
            ["late-a", "late-b"],
        ]


def test_large_table_preserves_corrections_across_interruptions_and_reload(
    spark, landing, loader, monkeypatch
):
    table = loader.curated
    load = IncrementalLoad(landing, loader)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "complete", stop)
        load.run()
    load.run()
    assert column(table.read(), "event_id") == ALL_IDS

    resends = [
        make_resend(1, event_id="a0", timestamp=None),
        make_resend(2, 3, True, event_id="a1"),
    ]
    # One long ID pushes the corrected IDs over the broadcast threshold.
    resends.append(make_resend(3, 3, True, event_id="x" * 20_000))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10_000)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_publish", stop)
        merge_resends(loader, make_df(spark, resends, RESEND_SCHEMA))
    for job in (table.recover, lambda: reload_all(landing, loader)):
        job()
        actual = table.read().select("event_id", "resend_id").collect()
        assert_rows_equal(actual, [("a0", 1), *((key, None) for key in ALL_IDS[2:])])
        assert ids_by_file(table) == [
            ["a0"],
            ON_TIME_IDS[2:6],
            ON_TIME_IDS[6:],
            ["late-a", "late-b"],
        ]


def test_backfill_stages_only_requested_dates_with_zstd(landing, loader, monkeypatch):
    staged_ids = []
    codecs = set()
    original_staged = Loader.staged

    @contextmanager
    def spy_staged(*args):
        with original_staged(*args) as staged_df:
            for uri in (uri for uri in staged_df.inputFiles() if "valid=" in uri):
                file = pq.ParquetFile(urlparse(uri).path)
                staged_ids.extend(file.read()["event_id"].to_pylist())
                codecs.add(file.metadata.row_group(0).column(0).compression)
            yield staged_df

    monkeypatch.setattr(Loader, "staged", spy_staged)
    backfill_files(landing, loader, DAY, DAY)
    assert (
        sorted(staged_ids) == column(loader.curated.read(), "event_id") == ON_TIME_IDS
    )
    assert codecs == {"ZSTD"}


def test_table_supports_mixed_compression_codecs(spark, loader):
    table = loader.curated
    df = curated(spark, [make_event()])
    table.append(df)
    replace(table, compression="zstd").append(df)
    files = [
        pq.read_metadata(Path(table.path, name))
        for name in list_parquet_files(table.path)
    ]
    assert sorted(file.row_group(0).column(0).compression for file in files) == [
        "SNAPPY",
        "ZSTD",
    ]
    assert column(table.read(), "event_id") == ["e1", "e1"]


@pytest.mark.parametrize(("filter_bytes", "is_full"), [(10**6, False), (1, True)])
def test_large_key_set_prefilters_join_and_returns_exact_results(
    spark, as_if_large, monkeypatch, filter_bytes, is_full
):
    lookup_keys = [f"k{index}" for index in range(1000)]
    unmatched_keys = [None, "", *(f"other{index}" for index in range(4000))]
    keys_df = make_df(spark, [{"key": key} for key in lookup_keys], "key string")
    df = make_df(
        spark,
        [{"key": key} for key in (lookup_keys + unmatched_keys) * 2],
        "key string",
    )
    join_input_counts = []
    original_join_to = Lookup.join_to

    def spy_join_to(lookup, facts_df, *args):
        join_input_counts.append(facts_df.filter(isnotnull("key")).count())
        return original_join_to(lookup, facts_df, *args)

    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", filter_bytes)
    monkeypatch.setattr(Lookup, "join_to", spy_join_to)
    key_set = key_sets.KeySet(Lookup.stored(keys_df), "key")
    assert column(key_set.matching(df), "key") == sorted(lookup_keys * 2)
    assert column(key_set.others(df), "key") == [
        None,
        None,
        *sorted(unmatched_keys[1:] * 2),
    ]
    assert [count > 2.1 * len(lookup_keys) for count in join_input_counts] == [
        is_full,
        is_full,
    ]
