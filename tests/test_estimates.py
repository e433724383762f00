"""Tests that approximate results stay within their error bounds of the exact values."""

import pytest

from tests.builders import make_event, make_df_with_event_time
from tests.compare import connect, valid_tests
from yieldlab.reports import estimates, queries


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_chips_is_within_five_percent(spark, data_dir):
    tests_pdf = valid_tests(data_dir).dropna(subset="event_date")
    expected_groups = {
        (fab, "all", None): group for fab, group in tests_pdf.groupby("fab")
    }
    for grain, period_col in (("day", "event_date"), ("week", "week_start")):
        periods = tests_pdf.groupby(["fab", period_col])
        expected_groups |= {
            (fab, grain, day.date()): group for (fab, day), group in periods
        }
    for row in queries.approx_distinct_chips(spark, data_dir).collect():
        group = expected_groups.pop((row.fab, row.grain, row.period_start))
        assert row.tests == len(group)
        assert row.chips_estimate == pytest.approx(
            group.chip_id.nunique(), rel=0.05, abs=2
        )
    assert not expected_groups


def test_sketches_merge_late_arriving_events(spark, tmp_path):
    for chip_ids in (("K1-1", "K1-2"), ("K1-2", "K1-3")):
        tests_df = make_df_with_event_time(
            spark, [make_event(chip_id=chip_id) for chip_id in chip_ids]
        )
        sketches_df = estimates.store_chip_sketches(
            tests_df, str(tmp_path / "sketches")
        )
    estimates_df = estimates.approx_distinct_chips(sketches_df).select(
        "tests", "chips_estimate"
    )
    assert estimates_df.collect() == [(4, 3)] * 3


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    keys = ["chip_type", "test_type"]
    groups = (
        valid_tests(data_dir, finite=True)
        .fillna(dict.fromkeys(keys, "none"))
        .groupby(keys)
    )
    rows = (
        queries.approx_measurement_quantiles(spark, data_dir).fillna("none").collect()
    )
    assert len(rows) == groups.ngroups
    for row in rows:
        readings = groups.measurement.get_group((row.chip_type, row.test_type))
        assert row.tests == len(readings)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert (readings == estimate).any()
            assert (readings < estimate).sum() <= (quantile + 0.002) * row.tests + 1
            assert (readings <= estimate).sum() >= (quantile - 0.002) * row.tests - 1


def test_most_tested_chips_includes_heavy_hitters_and_excludes_rare_chips(
    spark, data_dir
):
    counts = valid_tests(data_dir).chip_id.value_counts()
    total = counts.sum()
    rows = queries.approx_most_tested_chips(spark, data_dir).collect()
    assert {row.chip_id for row in rows} >= set(counts[counts > total / 500].index)
    for row in rows:
        assert row.all_tests == total
        assert counts[row.chip_id] >= total / 1000
        assert abs(row.tests_estimate - counts[row.chip_id]) <= total / 1000


def test_most_tested_chips_is_empty_for_empty_input(spark):
    assert (
        estimates.approx_most_tested_chips(make_df_with_event_time(spark, [])).collect()
        == []
    )


def test_known_event_filter_has_no_false_negatives(spark, data_dir):
    known_ids = set(valid_tests(data_dir).event_id)
    rows = queries.approx_known_event_filter(spark, data_dir).collect()
    with connect(data_dir) as connection:
        resend_counts = connection.sql(
            "SELECT event_id, count(DISTINCT resend_id) FROM resent_tests "
            "WHERE event_id IS NOT NULL GROUP BY event_id"
        )
        assert sorted(row[:2] for row in rows) == sorted(resend_counts.fetchall())
    assert all(row.maybe_known for row in rows if row.event_id in known_ids)
    false_positive_flags = [
        row.maybe_known for row in rows if row.event_id not in known_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3
