"""Tests for reports and models on extreme measurements and empty input."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.builders import make_event, make_df
from tests.compare import assert_rows_equal
from yieldlab.models import profiles
from yieldlab.reports.intake import column_profile
from yieldlab.reports.measurements import measurement_correlation, measurement_histogram
from yieldlab.schema import EVENT_COLUMNS, EVENT_SCHEMA, STANDARD_TESTS


@pytest.mark.parametrize(
    "readings",
    [
        [0.0, 2e25, 2.0000000000000006e25, 5e26, 1e27],
        [0.0005, 0.0014, 0.0015, 0.05],
        [1.7e308, 1.0],
    ],
)
def test_histogram_binning_is_consistent_across_magnitudes(spark, readings):
    thousandths = [
        math.floor(Fraction(repr(reading)) * 1000 + Fraction(1, 2))
        for reading in readings
    ]
    minimum = min(thousandths)
    span = max(thousandths) - min(thousandths) + 1
    bin_counts = Counter(50 * (value - minimum) // span for value in thousandths)
    expected = [
        (n, float((minimum + Fraction(n * span, 50)) / 1000), bin_counts[n])
        for n in bin_counts
    ]
    histogram_df = measurement_histogram(
        make_df(spark, [make_event(measurement=x) for x in readings])
    )
    assert_rows_equal(
        histogram_df.select("bin_no", "bin_start", "tests").collect(), expected
    )


def test_correlation_stays_finite_with_extreme_measurement(spark):
    readings = {
        "a": [1.0, 2.0, 4.0, 1e200],
        "b": [1.0, 3.0, 2.0, 9.0],
        "c": [2.0, 1.0, 7.0],
    }
    events = [
        make_event(chip_id=f"K1-{serial}", test_type=test_type, measurement=value)
        for test_type, values in readings.items()
        for serial, value in enumerate(values)
    ]
    actual_df = measurement_correlation(make_df(spark, events)).filter("test_a = 'a'")
    expected = [
        ("b", float(np.corrcoef([0, 0, 0, 1], readings["b"])[0, 1])),
        ("c", float(np.corrcoef(readings["a"][:3], readings["c"])[0, 1])),
    ]
    assert_rows_equal(actual_df.select("test_b", "correlation").collect(), expected)


def test_outlier_distances_are_scale_invariant(spark):
    def compute_distances(scale):
        rng = random.Random(0)
        events = [
            make_event(
                chip_id=f"K1-{serial}",
                test_type=test_type,
                measurement=rng.random() * scale,
            )
            for serial in range(20)
            for test_type in STANDARD_TESTS
        ]
        outliers_df = profiles.multivariate_chip_outliers(make_df(spark, events))
        return outliers_df.select("chip_id", "squared_distance").dropna().collect()

    assert len(baseline := compute_distances(1.0)) == 20
    assert_rows_equal(compute_distances(1e200), baseline)


def test_column_profile_covers_every_column_of_empty_table(spark):
    profile_df = column_profile(make_df(spark, [], EVENT_SCHEMA))
    counts_df = profile_df.select(
        "column_name", "total_rows", "null_rows", "distinct_values"
    )
    assert_rows_equal(counts_df.collect(), [(name, 0, 0, 0) for name in EVENT_COLUMNS])
