"""Edge case tests for timestamp handling, rounding and JSON parsing."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import column, make_event, make_df, make_json_line
from tests.compare import assert_rows_equal
from yieldlab.functions import metrics, times
from yieldlab.operators.json_lines import parse_lines
from yieldlab.reports.intake import landing_schema_drift
from yieldlab.schema import EVENT_SCHEMA

TIMESTAMP_CASES = {
    "2025-12-02T10:58:49": datetime(2025, 12, 2, 10, 58, 49),
    " 2025-12-02 10:58:49 ": datetime(2025, 12, 2, 10, 58, 49),
    "2025-12-02T10:58:49.25Z": datetime(2025, 12, 2, 10, 58, 49, 250000),
    "2025-12-02T23:30:00-02:00": datetime(2025, 12, 3, 1, 30),
    "2025-12-02T00:30+0530": datetime(2025, 12, 1, 19),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-12-02": datetime(2025, 12, 2),
    "2025-12-02T10:58:4Z": None,
    "2025-13-02T10:58:49": None,
    "2025-02-30T10:58:49": None,
    "yyyy-mm-ddThh:mm:s1": None,
    "04/12/2025 00:45": None,
    "10:58:49": None,
    "2025": None,
    "": None,
    None: None,
}


def test_parse_timestamp_returns_utc_or_null(spark):
    df = make_df(spark, [{"text": text} for text in TIMESTAMP_CASES], "text string")
    assert (
        dict(df.select("text", times.parse_timestamp(col("text"))).collect())
        == TIMESTAMP_CASES
    )


def test_timestamp_formatting_truncates_fractional_seconds(spark):
    df = make_df(
        spark, [{"at": datetime(2025, 3, 9, 2, 30, 0, 999999)}], "at timestamp_ntz"
    )
    formatted_df = df.select(
        times.format_iso_seconds(col("at")),
        *times.date_partition_columns(col("at")).values(),
    )
    assert tuple(formatted_df.first()) == ("2025-03-09T02:30:00", "2025", "03", "09")


def test_landed_since_filters_by_landing_date(spark):
    start_date = date(2025, 6, 15)
    days = [start_date + timedelta(days=offset) for offset in range(-400, 400)]
    df = make_df(
        spark, [make_event(year=day.year, month=day.month, day=day.day) for day in days]
    )
    landed_df = df.filter(times.landed_since(start_date)).select(
        times.landing_date().alias("landed")
    )
    assert column(landed_df, "landed") == days[400:]


def test_percent_rounds_half_up(spark):
    cases = [(5, 11, 45.45), (23, 160, 14.38), (201, 20_000, 1.01), (0, 0, None)]
    cases.append((23 * 10**11, 160 * 10**11, 14.38))
    df = make_df(
        spark, [{"a": count, "b": total} for count, total, _ in cases], "a long, b long"
    )
    actual = df.select("a", "b", metrics.percent(col("a"), col("b"))).collect()
    assert {tuple(row) for row in actual} == set(cases)


@pytest.mark.parametrize(
    ("values", "mean", "stddev"),
    [
        ([1.0, 1.001], 1.001, 0.001),
        ([0.0005], 0.001, None),
        ([0.0004996], 0.001, None),
        ([-1.0, -1.001], -1.001, 0.001),
        ([1e300, 1e300], 1e300, 0.0),
        ([1.0, math.inf], math.inf, math.nan),
        ([1.0, math.nan], math.nan, math.nan),
    ],
)
def test_rounded_mean_and_stddev(spark, values, mean, stddev):
    df = make_df(spark, [{"x": value} for value in values], "x double")
    actual_df = df.agg(metrics.rounded_mean(col("x")), metrics.rounded_stddev(col("x")))
    assert_rows_equal(actual_df.collect(), [(mean, stddev)])


@pytest.mark.parametrize("size", [1e12, 1e15])
def test_rounded_mean_is_exact_for_large_values(spark, size):
    rng = random.Random(0)
    groups = [
        [round(size + rng.uniform(-99, 99), 3) for _ in range(40)] for _ in range(100)
    ]
    rows = [
        {"k": key, "x": value} for key, values in enumerate(groups) for value in values
    ]
    means_df = (
        make_df(spark, rows, "k int, x double")
        .groupBy("k")
        .agg(metrics.rounded_mean(col("x")))
    )
    exact_means = (
        sum(map(Decimal, map(repr, values))) / len(values) for values in groups
    )
    expected = (
        float(mean.quantize(Decimal("0.001"), ROUND_HALF_UP)) for mean in exact_means
    )
    assert dict(means_df.collect()) == dict(enumerate(expected))


def parse_event_lines(spark, *lines):
    lines_df = make_df(
        spark, [{"line_text": line} for line in lines], "line_text string"
    )
    return parse_lines(lines_df, EVENT_SCHEMA)


def test_malformed_line_parses_to_single_null_row(spark):
    # Synthetic corrupt records: none is exactly one valid JSON object.
    valid_line = make_json_line()
    malformed_lines = [
        "oops",
        "null",
        "[]",
        f"[{valid_line},{valid_line}]",
        f"{valid_line} x",
        f"{valid_line}]",
        valid_line[:-1],
    ]
    malformed_lines += [
        '{"measurement":NaN}',
        '{"other":+INF}',
        '{"event_id":"a"},{}]',
        '{"a":1},{"a":2}',
    ]
    rows = parse_event_lines(spark, "", " \t", *malformed_lines).collect()
    assert_rows_equal(rows, [(*[None] * 9, line) for line in malformed_lines])


def test_type_mismatch_nulls_only_the_affected_field(spark):
    lines = (
        make_json_line(measurement="60.5"),
        make_json_line(passed="true"),
        make_json_line(measurement=3, extra={"a": 1}),
    )
    parsed_df = parse_event_lines(spark, *lines).select(
        "event_id", "measurement", "passed", "unread_text"
    )
    expected = [
        ("e1", None, True, lines[0]),
        ("e1", 0.7, None, lines[1]),
        ("e1", 3.0, True, None),
    ]
    assert_rows_equal(parsed_df.collect(), expected)


def test_parses_only_standard_non_finite_literals(spark):
    lines = [
        make_json_line(measurement=literal)
        for literal in ("NaN", "Infinity", "+INF", "+Infinity")
    ]
    parsed_df = parse_event_lines(spark, *lines).select("measurement", "unread_text")
    expected = [(math.nan, None), (math.inf, None), (None, lines[2]), (None, lines[3])]
    assert_rows_equal(parsed_df.collect(), expected)


def test_number_in_string_field_is_preserved_verbatim(spark):
    values = [
        "1.50",
        "1e3",
        "12345678901234567890.123",
        "-0",
        "1e999",
        "17",
        "true",
        "[1,2]",
    ]
    values += [
        "[-0]",
        "[1.50,1e3]",
        '{"a":[12345678901234567890.10,"2.50",""],"_":{"b":-1E-5}}',
    ]
    lines = [
        f'{{"fab":"a \\" 1.50","event_id":{value},"measurement":2}}' for value in values
    ]
    parsed_df = parse_event_lines(spark, *lines).select(
        "event_id", "fab", "measurement", "unread_text"
    )
    assert_rows_equal(
        parsed_df.collect(), [(value, 'a " 1.50', 2.0, None) for value in values]
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    line = '{"a": 1, "a": "1", "q\\"r": [], "": null, "fab": {"inner": true}}'
    lines_df = make_df(spark, [make_event()]).withColumn("line_text", lit(line))
    fields = landing_schema_drift(lines_df).select("field_name", "json_type").collect()
    assert dict(fields) == {"a": "string", 'q"r': "array", "": "null", "fab": "object"}
