"""Tests that check models against brute-force implementations, invariants and held-out data."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.builders import at, column, make_event, make_df, make_df_with_event_time
from tests.compare import assert_rows_equal, brute_force_components, valid_tests
from yieldlab.models import change_points, profiles, queries, root_causes, screening
from yieldlab.models.failure_risk import chip_failure_risk, predict_missing_verdicts
from yieldlab.models.forecast import daily_yield_forecast
from yieldlab.schema import STANDARD_TESTS

TEST_TYPES = list(STANDARD_TESTS)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def mean_readings(data_dir, index_cols):
    tests_pdf = valid_tests(data_dir, finite=True)
    return tests_pdf.pivot_table("measurement", index_cols, "test_type")[TEST_TYPES]


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def make_profile_events(readings):
    return [
        make_event(
            chip_id=f"K1-{serial}", test_type=test_type, measurement=float(value)
        )
        for serial, profile in enumerate(readings)
        for test_type, value in zip(TEST_TYPES, profile)
    ]


def test_change_points_match_recursive_binary_segmentation(spark, data_dir):
    def log_likelihood(days):
        total = sum(day[1] for day in days)
        passes = sum(day[2] for day in days)
        return sum(
            count * math.log(count / total)
            for count in (passes, total - passes)
            if count
        )

    def split_segments(days):
        gains = [
            log_likelihood(days[:split])
            + log_likelihood(days[split:])
            - log_likelihood(days)
            for split in range(1, len(days))
        ]
        if max(gains, default=0) <= 8:
            return [days]
        split = gains.index(max(gains)) + 1
        return split_segments(days[:split]) + split_segments(days[split:])

    expected = []
    for fab, tests_pdf in valid_tests(data_dir).groupby("fab"):
        daily_verdicts = tests_pdf.groupby("event_date").passed
        for segment in split_segments(
            [
                (day.date(), len(passed), int(passed.sum()))
                for day, passed in daily_verdicts
            ]
        ):
            dates, test_counts, pass_counts = zip(*segment)
            expected.append(
                (fab, dates[0], dates[-1], sum(test_counts), sum(pass_counts))
            )
    assert_rows_equal(queries.yield_change_points(spark, data_dir).collect(), expected)


def test_change_points_locate_injected_yield_drop(spark):
    events = [
        make_event(timestamp=at(days=day), passed=day not in (4, 5))
        for day in range(10)
    ] * 20
    segments_df = change_points.yield_change_points(
        make_df_with_event_time(spark, events)
    )
    assert [start.day for start in column(segments_df, "start_date")] == [1, 5, 7]


def test_fitted_factors_reproduce_marginal_totals(spark, data_dir):
    keys = ["fab", "chip_type", "test_type", "operator_id"]
    cells_pdf = queries.failure_factor_fit(spark, data_dir).fillna("none").toPandas()
    assert cells_pdf.tests.sum() == valid_tests(data_dir).passed.count()
    for key in keys:
        marginals = cells_pdf.groupby(key)[["failures", "expected_failures"]].sum()
        tolerance = np.maximum(0.005 * marginals.failures, 0.1)
        assert (
            abs(marginals.expected_failures - marginals.failures) <= tolerance
        ).all()

    # A multiplicative model is linear in log space, so least squares should fit it exactly.
    positive_pdf = cells_pdf[cells_pdf.expected_failures > 0]
    design_matrix = pd.get_dummies(positive_pdf[keys]).to_numpy(float)
    log_rates = np.log(positive_pdf.expected_failures / positive_pdf.tests)
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0],
        log_rates,
        atol=1e-6,
    )


def test_greedy_test_order_maximizes_marginal_coverage(spark):
    failures = {"K1-1": "ab", "K1-2": "ab", "K1-3": "a", "K1-4": "c"}
    events = [
        make_event(chip_id=c, test_type=t, passed=False)
        for c, test_types in failures.items()
        for t in test_types
    ]
    test_order_df = screening.greedy_test_order(make_df(spark, events))
    actual = test_order_df.select(
        "pick_no", "test_type", "new_chips", "caught_share"
    ).collect()
    assert_rows_equal(actual, [(1, "a", 3, 0.75), (2, "c", 1, 1.0)])
    assert screening.greedy_test_order(make_df(spark, [])).isEmpty()


def test_incidents_match_brute_force_connected_components(spark, data_dir):
    tests_pdf = valid_tests(data_dir).dropna(subset=["event_ts", "passed"])
    columns = ["event_ts", "chip_id", "operator_id", "event_id"]
    failures = list(
        tests_pdf[~tests_pdf.passed][columns].drop_duplicates().fillna("").itertuples()
    )
    edges = [
        (a, b)
        for a, b in combinations(failures, 2)
        if (a.chip_id == b.chip_id or a.operator_id == b.operator_id != "")
        and abs(a.event_ts - b.event_ts) <= timedelta(minutes=30)
    ]
    expected = []
    for incident in brute_force_components(edges):
        events = sorted((row.event_ts.to_pydatetime(), row.chip_id) for row in incident)
        if len(events) >= 3:
            expected.append(
                (
                    *events[0],
                    events[-1][0],
                    len(events),
                    len({row[1] for row in events}),
                )
            )
    assert_rows_equal(queries.failure_incidents(spark, data_dir).collect(), expected)


def test_incidents_are_unchanged_under_large_input_query_plans(spark, odd_dir, request):
    expected = queries.failure_incidents(spark, odd_dir).collect()
    request.getfixturevalue("as_if_large")
    assert_rows_equal(queries.failure_incidents(spark, odd_dir).collect(), expected)


def test_verdicts_are_predicted_on_held_out_tests(spark, large_dir):
    tests_pdf = valid_tests(large_dir, finite=True)
    training_pdf = tests_pdf[
        tests_pdf.passed.notna() & (tests_pdf.landing_date < "2026-01-12")
    ]
    scored_pdf = queries.predict_missing_verdicts(spark, large_dir).toPandas()
    assert len(scored_pdf) == len(tests_pdf) - len(training_pdf)
    assert scored_pdf.fail_probability.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna(subset="passed")
    probabilities = labeled_pdf.fail_probability
    failed = ~labeled_pdf.passed.astype(bool)
    assert roc_auc(probabilities, failed) >= 0.76
    assert log_loss(probabilities, failed) < log_loss(
        1 - training_pdf.passed.mean(), failed
    )


def test_later_failures_are_predicted_on_held_out_chips(spark, large_dir):
    chips_pdf = queries.chip_failure_risk(spark, large_dir).toPandas()
    assert roc_auc(chips_pdf.risk, chips_pdf.failed_later) >= 0.72


def test_failure_risk_scores_every_recent_chip_from_its_first_ten_minutes(
    spark, odd_dir
):
    expected = []
    tests_pdf = valid_tests(odd_dir, finite=True).dropna(subset="event_ts")
    for chip_id, rows in tests_pdf.groupby("chip_id"):
        first_ts = rows.event_ts.min().to_pydatetime()
        is_early = rows.event_ts <= first_ts + timedelta(minutes=10)
        if first_ts.date() >= date(2026, 1, 12):
            expected.append(
                (
                    chip_id,
                    first_ts,
                    int(is_early.sum()),
                    bool((~rows.passed[~is_early]).any()),
                )
            )
    rows = queries.chip_failure_risk(spark, odd_dir).collect()
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (predict_missing_verdicts, "fail_probability"),
        (chip_failure_risk, "risk"),
        (daily_yield_forecast, "forecast_pct"),
    ],
)
def test_predictions_have_no_target_leakage(spark, model, prediction):
    training_events = [
        make_event(
            chip_id=f"K1-{serial}", timestamp=at(hours=hour), passed=serial % 3 > 0
        )
        for serial in range(30)
        for hour in (0, 1)
    ]

    def predict_with_label(label):
        unseen_event = make_event(
            chip_id="K1-99", test_type=None, operator_id="new", day=9
        )
        holdout_events = [
            {**unseen_event, "timestamp": at(days=8)},
            {**unseen_event, "timestamp": at(days=8, hours=1), "passed": label},
        ]
        return column(
            model(
                make_df_with_event_time(spark, training_events + holdout_events),
                date(2025, 12, 5),
            ),
            prediction,
        )

    predictions_if_passed = predict_with_label(True)
    assert predictions_if_passed and predictions_if_passed == pytest.approx(
        predict_with_label(False)
    )


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    tests_pdf = valid_tests(large_dir).fillna({"passed": False})
    training_groups = tests_pdf[tests_pdf.event_date < "2026-01-19"].groupby(
        ["fab", "chip_type"]
    )
    forecasts = queries.daily_yield_forecast(spark, large_dir).toPandas()
    forecasts = forecasts.join(
        100 * training_groups.passed.mean().rename("long_run"), on=["fab", "chip_type"]
    )
    assert (
        len(forecasts) == 7 * training_groups.ngroups
        and forecasts.forecast_pct.between(0, 100).all()
    )

    def weighted_abs_error(predicted_pct):
        return abs(predicted_pct * forecasts.tests - 100 * forecasts.passes).sum()

    assert weighted_abs_error(forecasts.forecast_pct) <= 0.9 * weighted_abs_error(
        forecasts.long_run
    )


def test_forecast_tracks_step_change_at_high_volume(spark):
    # Synthetic data: 15,000 tests a day, with one fab's yield dropping two weeks before the forecast.
    tests_df = spark.range(56 * 15_000, numPartitions=2).selectExpr(
        "date_add(DATE '2025-12-01', int(id div 15000)) AS event_date",
        "'F' || id % 3 AS fab",
        "'K' || id % 4 AS chip_type",
        "rand(1) > (0.06 + id % 4 / 100) * if(id % 3 = 0 AND id >= 35 * 15000, 1.6, 1) AS passed",
    )
    forecasts = daily_yield_forecast(tests_df, date(2026, 1, 19))
    training_df = tests_df.where("event_date < '2026-01-19'").selectExpr(
        "*", "100 * int(passed) AS pct"
    )
    forecasts = forecasts.join(
        training_df.groupBy("fab", "chip_type").avg("pct"), ["fab", "chip_type"]
    ).toPandas()
    error, baseline_error = (
        abs(forecasts[prediction_col] * forecasts.tests - 100 * forecasts.passes).sum()
        for prediction_col in ("forecast_pct", "avg(pct)")
    )
    assert forecasts.tests.sum() >= 100_000 and error <= 0.8 * baseline_error


@pytest.mark.parametrize("dataset", ["small_dir", "medium_dir", "large_dir"])
def test_clusters_are_compact_with_correct_centroid_distances(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    readings = mean_readings(data_dir, "chip_id").dropna()
    z_scores = (readings - readings.mean()) / readings.std(ddof=0)
    chips_pdf = (
        queries.chip_profile_clusters(spark, data_dir).toPandas().set_index("chip_id")
    )
    assert len(chips_pdf) == len(z_scores) and set(chips_pdf.cluster_no) == {0, 1, 2, 3}
    chips_pdf = chips_pdf.loc[z_scores.index]
    centroids = z_scores.groupby(chips_pdf.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(z_scores.to_numpy()[:, None] - centroids, axis=2)
    expected_distances = distances[range(len(chips_pdf)), chips_pdf.cluster_no]
    np.testing.assert_allclose(
        chips_pdf.distance, expected_distances, rtol=0, atol=1e-8
    )
    assert (distances.argmin(axis=1) == chips_pdf.cluster_no).mean() >= 0.98
    assert (chips_pdf.distance**2).sum() <= 0.7 * (z_scores**2).sum().sum()


def test_rare_profiles_form_separate_clusters(spark):
    readings = [[1] * 5] * 300 + [[value, 1, 1, 1, 1] for value in (2, 3, 4)]
    chips_df = profiles.chip_profile_clusters(
        make_df(spark, make_profile_events(readings))
    )
    assert column(chips_df.groupBy("cluster_no").count(), "count") == [1, 1, 1, 300]


def test_skipped_measurement_predictions_match_least_squares(spark, data_dir):
    expected = []
    complete_pdf = mean_readings(data_dir, ["fab", "chip_id"]).dropna(
        subset=TEST_TYPES[:4]
    )
    for _, chips_pdf in complete_pdf.groupby("fab"):
        design_matrix = chips_pdf[TEST_TYPES[:4]].assign(intercept=1.0)
        has_target = chips_pdf.peak_clock.notna()
        coefficients = np.linalg.lstsq(
            design_matrix[has_target], chips_pdf.peak_clock[has_target]
        )[0]
        for key, measured, predicted in zip(
            chips_pdf.index, chips_pdf.peak_clock, design_matrix @ coefficients
        ):
            measured = None if math.isnan(measured) else measured
            predicted = predicted if has_target.sum() >= 10 else None
            expected.append((*key, measured, predicted, int(has_target.sum())))
    assert_rows_equal(
        queries.predict_skipped_measurement(spark, data_dir).collect(), expected
    )


def test_outliers_match_mahalanobis_distance(spark, data_dir):
    keys = ["chip_type", "chip_id"]
    all_passed = valid_tests(data_dir, finite=True).groupby(keys).passed.all()
    expected = []
    for _, chips_pdf in mean_readings(data_dir, keys).dropna().groupby("chip_type"):
        passing_pdf = chips_pdf[all_passed[chips_pdf.index]]
        inverse_cov = (
            np.linalg.inv(passing_pdf.cov()) if len(passing_pdf) >= 10 else None
        )
        for key, deviation in zip(
            chips_pdf.index, (chips_pdf - passing_pdf.mean()).to_numpy()
        ):
            distance = (
                None
                if inverse_cov is None
                else float(deviation @ inverse_cov @ deviation)
            )
            expected.append(
                (*key, not all_passed[key], distance, distance and distance > 20.515)
            )
    assert_rows_equal(
        queries.multivariate_chip_outliers(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("slope", [0, 3])
def test_collinear_features_produce_null_predictions(spark, slope):
    readings = np.random.default_rng(4).uniform(1, 2, (30, 5))
    readings[:, 1] = slope * readings[:, 0] + 0.1
    tests_df = make_df(spark, make_profile_events(readings))
    assert (
        column(profiles.predict_skipped_measurement(tests_df), "predicted")
        == [None] * 30
    )
    assert (
        column(profiles.multivariate_chip_outliers(tests_df), "is_outlier")
        == [None] * 30
    )


def generate_random_events(get_failure_probability):
    rng = random.Random(5)
    for _ in range(12_000):
        event = make_event(
            fab=rng.choice(("North", "South")),
            chip_type=rng.choice(("K1", "M2", "Z3", None)),
            test_type=rng.choice(TEST_TYPES),
            operator_id=f"OPR{rng.randrange(20)}",
            measurement=rng.choice((rng.random(),) * 50 + (math.nan,)),
            timestamp=at(days=rng.randrange(28)),
        )
        yield {**event, "passed": rng.random() > get_failure_probability(event)}


def test_finds_exactly_the_injected_root_causes(spark):
    def get_failure_probability(event):
        is_low_yield_product = (event["fab"], event["chip_type"]) == ("South", "M2")
        return (
            0.03
            * (8 if is_low_yield_product else 1)
            * (4 if event["operator_id"] == "OPR7" else 1)
        )

    tests_df = make_df_with_event_time(
        spark, generate_random_events(get_failure_probability)
    )
    causes = root_causes.low_yield_root_causes(tests_df).orderBy("place").collect()
    assert [row.cause for row in causes] == [
        "fab South, chip_type M2",
        "operator_id OPR7",
    ]
    assert [row.risk_ratio for row in causes] == pytest.approx([8, 4], rel=0.25)


@pytest.mark.parametrize("chance", [0, 0.1, 1])
def test_uniform_failure_rate_has_no_root_causes(spark, chance):
    assert root_causes.low_yield_root_causes(
        make_df_with_event_time(spark, generate_random_events(lambda _: chance))
    ).isEmpty()
