"""Test that physical plans include the optimizations needed for large inputs."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from tests.builders import families
from yieldlab.operators.lookups import Lookup
from yieldlab.reports import queries, yields
from yieldlab.session import temporary_settings
from yieldlab.sources.dataset import Dataset
from yieldlab.sources.partitioned import read_slice


def plan(df):
    untruncated_conf = {"spark.sql.maxMetadataStringLength": 10_000}
    out = io.StringIO()
    with temporary_settings(df.sparkSession, untruncated_conf), redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_main_report_prunes_columns_and_aggregates_before_shuffle(spark, odd_dir):
    plan_text = plan(queries.yield_by_fab_chip(spark, odd_dir))
    columns = set(re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan_text)[1]))
    assert columns == {
        "event_id",
        "chip_id",
        "chip_type",
        "fab",
        "measurement",
        "passed",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(event_id\).*In\(fab", plan_text)
    assert "partial_count" in plan_text and plan_text.count("hashpartitioning") == 1


def test_curation_avoids_shuffles_and_python_udfs(spark, odd_dir):
    plan_text = plan(Dataset(spark, odd_dir).curated_tests())
    assert "BroadcastHashJoin" in plan_text
    assert not re.search("partitioning|Python|Pandas", plan_text)


def test_date_filter_does_not_reparse_timestamps(spark, odd_dir):
    tests_df = Dataset(spark, odd_dir).timed_tests()
    trend_df = yields.daily_yield_trend(tests_df.where("event_date IS NOT NULL"))
    assert plan(trend_df).count("RLIKE") == plan(tests_df).count("RLIKE")


def test_repeat_failure_chips_avoids_global_sort(spark, odd_dir):
    assert "TakeOrderedAndProject" in plan(queries.repeat_failure_chips(spark, odd_dir))


@pytest.mark.parametrize(
    "query", [queries.worst_chips_per_week, queries.stratified_audit_sample]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir, query):
    assert re.search("WindowGroupLimit .* Partial", plan(query(spark, odd_dir)))


def test_fab_and_date_filters_prune_partitions(spark, odd_dir):
    table = Dataset(spark, odd_dir).store_curated()
    week_df = read_slice(table, ["North"], date(2025, 12, 22), date(2025, 12, 28))
    for df in (week_df, table.read().where(table.partitions_of(week_df))):
        assert re.search(
            r"DataFilters: \[\].*PartitionFilters: \[.*fab.*event_date", plan(df)
        )


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10**6, True), (10, False)])
def test_only_small_lookups_are_broadcast(
    spark, odd_dir, monkeypatch, max_bytes, is_broadcast
):
    monkeypatch.setattr("yieldlab.operators.lookups.MAX_BROADCAST_BYTES", max_bytes)
    tests_df = Dataset(spark, odd_dir).raw_tests()
    families_df = families(spark)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for lookup in (
            Lookup.checked(families_df, "chip_type"),
            Lookup.stored(families_df),
        ):
            assert (
                "Broadcast" in plan(lookup.join_to(tests_df, ["chip_type"]))
            ) == is_broadcast
