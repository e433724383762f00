"""Test which rows pass validation and that all rejected rows are accounted for."""

import math

import pytest

from tests.builders import FABS, FAMILIES, column, make_event, families, make_df
from yieldlab.operators import validation
from yieldlab.operators.enrichment import build_family_lookup, with_family
from yieldlab.plans.backlog import repair_dead_letters
from yieldlab.schema import FAMILY_SCHEMA

VALID_CASES = [
    {},
    {"event_id": ""},
    {"chip_id": "Z9-1"},
    {"chip_id": "K1-1\n"},
    {"measurement": 0.0},
    {"measurement": math.nan},
    {"measurement": math.inf},
    {"passed": None, "timestamp": None, "chip_type": None, "test_type": None},
]
INVALID_CASES = [
    {"event_id": None},
    {"chip_id": None},
    {"chip_id": "k1-1"},
    {"chip_id": "KK1-1"},
    {"chip_id": " K1-1"},
    {"chip_id": "K1-1\n\n"},
    {"chip_id": "K1-٣"},
    {"measurement": None},
    {"measurement": -0.001},
    {"fab": None},
    {"fab": "north"},
]


def test_each_row_is_either_valid_or_rejected(spark):
    rows = [make_event(**overrides, operator_id="accept") for overrides in VALID_CASES]
    rows += [
        make_event(**overrides, operator_id="reject") for overrides in INVALID_CASES
    ]
    raw_df = make_df(spark, rows)
    rules = validation.standard_rules(FABS)
    assert column(validation.filter_valid_rows(raw_df, rules), "operator_id") == [
        "accept"
    ] * len(VALID_CASES)
    assert column(validation.filter_rejected_rows(raw_df, rules), "operator_id") == [
        "reject"
    ] * len(INVALID_CASES)


def test_identical_rejects_are_deduplicated_but_all_counted(spark):
    invalid_row = make_event(fab=None)
    raw_df = make_df(
        spark,
        [
            make_event(),
            make_event(),
            invalid_row,
            invalid_row,
            {**invalid_row, "day": 2},
            make_event(fab=""),
        ],
    )
    rules = validation.standard_rules(FABS)
    assert validation.filter_rejected_rows(raw_df, rules).count() == 3
    assert validation.filter_rejected_rows(raw_df, rules, distinct=False).count() == 4
    assert tuple(
        validation.summarize_validation_counts(
            validation.count_validation_outcomes(raw_df, rules)
        ).first()
    ) == (6, 2, 4, 3)


def test_empty_input_has_zero_counts(spark):
    counts_df = validation.count_validation_outcomes(
        make_df(spark, []), validation.standard_rules(FABS)
    )
    assert tuple(validation.summarize_validation_counts(counts_df).first()) == (
        0,
        0,
        0,
        0,
    )


def test_rules_can_be_extended(spark):
    rules = {
        **validation.standard_rules(FABS),
        "no_verdict": validation.not_null("passed"),
    }
    assert (
        validation.filter_valid_rows(
            make_df(spark, [make_event(), make_event(passed=None)]), rules
        ).count()
        == 1
    )


@pytest.mark.parametrize("max_bytes", [10**7, 0])
def test_large_allow_list_accepts_same_rows_with_or_without_broadcast(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr("yieldlab.operators.lookups.MAX_BROADCAST_BYTES", max_bytes)
    fabs = validation.build_allow_list(
        spark.range(10_001).selectExpr("'F' || id AS fab"), "fab"
    )
    rules = validation.standard_rules(fabs)
    raw_df = make_df(
        spark, [make_event(fab=fab) for fab in ("F0", "F10000", "F10001", " f7", None)]
    )
    assert column(validation.filter_valid_rows(raw_df, rules), "fab") == [
        "F0",
        "F10000",
    ]
    assert column(validation.filter_rejected_rows(raw_df, rules), "fab") == [
        None,
        " f7",
        "F10001",
    ]
    assert tuple(
        validation.summarize_validation_counts(
            validation.count_validation_outcomes(raw_df, rules)
        ).first()
    ) == (5, 2, 3, 3)
    assert column(
        validation.filter_valid_rows(repair_dead_letters(raw_df, fabs), rules), "fab"
    ) == ["F0", "F10000", "F7"]


def test_unknown_chip_types_get_null_family(spark):
    tests_df = make_df(
        spark, [make_event(), make_event(chip_type="k1"), make_event(chip_type=None)]
    )
    assert column(with_family(tests_df, families(spark)), "family") == [
        None,
        None,
        "Kite",
    ]


def test_lookup_can_be_built_from_rows(spark):
    lookup = build_family_lookup(spark, [("K1", "Kite", "2020")])
    assert column(
        with_family(make_df(spark, [make_event()]), lookup), "launch_year"
    ) == ["2020"]


def test_lookup_with_duplicate_chip_type_raises(spark):
    with pytest.raises(ValueError, match="'K1' more than once"):
        with_family(
            make_df(spark, [make_event()]), make_df(spark, FAMILIES * 2, FAMILY_SCHEMA)
        )
