"""Failure probability models for individual tests and for a chip's remaining tests."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from yieldlab.functions.times import interval, landing_date
from yieldlab.models.classifier import (
    fit_classifier,
    encode_step_features,
    hash_feature,
    with_tail_steps,
)
from yieldlab.operators.lookups import join_lookup
from yieldlab.operators.selection import drop_nulls, filter_finite_measurements
from yieldlab.sources.scratch import materialize

_WORKLOAD_COLUMNS = ("fab", "chip_type", "test_type")
_CONTEXT_COLUMNS = (*_WORKLOAD_COLUMNS, "operator_id")


def predict_missing_verdicts(tests: DataFrame, train_before: date) -> DataFrame:
    """Train on verdicts that landed before ``train_before`` and score all other tests.

    Later tests that already have a verdict are also scored, to validate the model.
    """
    tests = filter_finite_measurements(tests).select(
        "event_id",
        *_CONTEXT_COLUMNS,
        "measurement",
        "passed",
        landing_date().alias("landing_date")
    )
    is_training = isnotnull("passed") & (col("landing_date") < train_before)
    context_features = array(
        hash_feature("fab", "fab"),
        hash_feature("chip type", "chip_type"),
        hash_feature("operator", "operator_id"),
        hash_feature("chip type at fab", "fab", "chip_type"),
        hash_feature("test at fab", "fab", "test_type"),
    )
    features = concat(
        context_features,
        encode_step_features(hash_feature("reading", "test_type"), col("tail_steps")),
    )
    binned_tests = with_tail_steps(tests, tests.filter(is_training))
    examples = (
        binned_tests.filter(is_training)
        .groupBy(*_CONTEXT_COLUMNS, "tail_steps", (~col("passed")).alias("failed"))
        .count()
    )
    probability = fit_classifier(
        examples.withColumn("traits", features)
    ).failure_chance(features)
    return binned_tests.filter(~is_training).select(
        *tests.columns, probability.alias("fail_probability")
    )


def chip_failure_risk(
    tests: DataFrame, train_before: date, early: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Train on chips first tested before ``train_before`` and score the rest on their early tests."""
    timeline = _with_first_test_time(
        drop_nulls(filter_finite_measurements(tests), "event_ts")
    ).withColumn(
        "is_early", col("event_ts") <= col("first_tested_at") + interval(early)
    )
    is_early = col("is_early")
    has_failed = col("passed").eqNullSafe(False)
    early_or_failed = materialize(
        timeline.filter(is_early | has_failed).select(
            "chip_id",
            "first_tested_at",
            "is_early",
            *_WORKLOAD_COLUMNS,
            "measurement",
            "passed"
        )
    )
    is_training = col("first_tested_at").cast("date") < train_before
    # The collected set stays small: a chip has few distinct outcomes per workload, even if retested.
    outcome = struct(
        *_WORKLOAD_COLUMNS, "tail_steps", has_failed.cast("int").alias("failed")
    )
    chips = materialize(
        with_tail_steps(early_or_failed, early_or_failed.filter(is_training & is_early))
        .groupBy("chip_id", "first_tested_at")
        .agg(
            count_if(is_early).alias("early_tests"),
            bool_or(~is_early).alias("failed_later"),
            _build_chip_features(
                collect_set(when(is_early, outcome)), count_if(is_early & has_failed)
            ).alias("traits"),
        )
    )
    examples = chips.filter(is_training).groupBy(
        "traits", col("failed_later").alias("failed")
    )
    risk = fit_classifier(examples.count()).failure_chance(col("traits"))
    return chips.filter(~is_training).withColumn("risk", risk).drop("traits")


def _build_chip_features(outcomes: Column, num_failures: Column) -> Column:
    """Build a chip's features from the distinct outcomes and failure count of its early tests."""

    def encode_outcome(outcome: Column) -> Column:
        return concat(
            array(
                hash_feature("fab", outcome["fab"]),
                hash_feature("chip type", outcome["chip_type"]),
            ),
            encode_step_features(
                hash_feature("reading", outcome["test_type"]), outcome["tail_steps"]
            ),
            encode_step_features(
                hash_feature("failed", outcome["test_type"]), outcome["failed"]
            ),
        )

    failure_features = encode_step_features(
        hash_feature("failures"), least(num_failures, lit(3))
    )
    return sort_array(
        array_union(flatten(transform(outcomes, encode_outcome)), failure_features)
    )


def _with_first_test_time(tests: DataFrame) -> DataFrame:
    first_test_times = tests.groupBy("chip_id").agg(
        F.min("event_ts").alias("first_tested_at")
    )
    return join_lookup(tests, first_test_times, ["chip_id"])
