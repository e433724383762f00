"""Root cause analysis: finding the combinations of dimension values that best explain failures."""

import math
import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    ln,
    nanvl,
    percentile_approx,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from yieldlab.functions.linalg import array_elements
from yieldlab.functions.metrics import failure_count, row_count
from yieldlab.functions.times import week_start
from yieldlab.operators.lookups import join_lookup
from yieldlab.operators.selection import drop_nulls, filter_finite_measurements
from yieldlab.sources.literals import create_literal_df
from yieldlab.sources.scratch import materialize

_DIMENSION_COLUMNS = (
    "fab",
    "chip_type",
    "test_type",
    "operator_id",
    "week_start",
    "measurement_range",
)
_METRIC_COLUMNS = ("tests", "failures", "expected")

# usual_share is the fraction of a cause's failures that would have occurred without it.
_CAUSE_SCHEMA = (
    "place int, fab string, chip_type string, test_type string, operator_id string, "
    "week_start date, measurement_range string, tests long, failures long, usual_share double"
)


def low_yield_root_causes(
    tests: DataFrame, top: int = 10, max_conditions: int = 3, min_failures: int = 10
) -> DataFrame:
    """Greedily select up to ``top`` causes of yield loss, each best explaining the residual failures.

    A cause constrains up to ``max_conditions`` of fab, chip type, test type, operator, week and
    measurement range; the other dimensions are null. Candidates with at least ``min_failures`` are
    ranked by Poisson log-likelihood gain. Expected failures are then updated with the selected
    cause's effect, so an equivalent candidate is not selected again, although a subset with a
    higher failure rate still can be. The search stops when the best candidate is not significant
    after correcting for multiple comparisons.

    ``risk_ratio`` compares a cause's tests with similar tests outside it. ``lost_yield_points`` is
    the overall yield gained by eliminating only that cause; causes overlap, so it is not additive.
    """
    cells = materialize(_aggregate_cells(tests))
    total_tests, total_failures = cells.agg(F.sum("tests"), F.sum("failures")).first()
    total_tests = total_tests or 1
    total_failures = total_failures or 0
    cells = cells.withColumn("expected", col("tests") * (total_failures / total_tests))
    is_candidate = col("failures") >= min_failures
    candidates = materialize(
        _sum_metrics(_expand_combinations(cells, max_conditions)).filter(is_candidate)
    )
    min_gain = math.log(max(candidates.count(), 1) / 0.01)

    causes = []
    while best := _select_best_candidate(candidates, total_failures, min_gain):
        matched_ratio = best.failures / best.expected
        unmatched_ratio = (total_failures - best.failures) / (
            total_failures - best.expected
        )
        causes.append((len(causes) + 1, *best[:-1], unmatched_ratio / matched_ratio))
        if len(causes) >= top:
            break

        # Re-aggregate only the cells matching the cause; all others scale by the same factor.
        expected = col("expected")
        deltas = _expand_combinations(
            cells.filter(_matches_cause(best)), max_conditions
        ).select(
            *_DIMENSION_COLUMNS,
            (expected * (matched_ratio - unmatched_ratio)).alias("expected"),
        )
        rescaled = candidates.withColumn("expected", expected * unmatched_ratio)
        updated = _sum_metrics(rescaled.unionByName(deltas, allowMissingColumns=True))
        candidates = materialize(updated.filter(is_candidate))
        factor = when(_matches_cause(best), matched_ratio).otherwise(unmatched_ratio)
        cells = cells.withColumn("expected", expected * factor)
    causes_df = create_literal_df(
        tests.sparkSession, causes[:top], StructType.fromDDL(_CAUSE_SCHEMA)
    )
    return _build_report(causes_df, total_tests)


def _aggregate_cells(tests: DataFrame) -> DataFrame:
    """Count tests and failures by all dimensions. Ranges are a test type's bottom and top 15%."""
    quantiles = (
        filter_finite_measurements(tests)
        .groupBy("test_type")
        .agg(percentile_approx("measurement", [0.15, 0.85], 1000).alias("edges"))
    )
    reading, (low, high) = nanvl("measurement", lit(None)), array_elements(
        col("edges"), 2
    )
    measurement_range = when(reading < low, concat(lit("below "), low)).when(
        reading > high, concat(lit("above "), high)
    )
    return (
        join_lookup(drop_nulls(tests, "passed"), quantiles, ["test_type"], "left")
        .withColumns(
            {"week_start": week_start(), "measurement_range": measurement_range}
        )
        .groupBy(*_DIMENSION_COLUMNS)
        .agg(row_count().alias("tests"), failure_count().alias("failures"))
    )


def _expand_combinations(cells: DataFrame, max_conditions: int) -> DataFrame:
    """Explode each cell into one row per grouping set of its non-null dimensions, nulling the rest.

    Grouping sets are encoded as bit masks. ``measurement_range`` only appears with ``test_type``.
    """
    bits = {name: 1 << index for index, name in enumerate(_DIMENSION_COLUMNS)}
    masks = ", ".join(
        str(sum(bits[name] for name in subset))
        for size in range(1, max_conditions + 1)
        for subset in combinations(_DIMENSION_COLUMNS, size)
        if "test_type" in subset or "measurement_range" not in subset
    )
    null_mask = " + ".join(
        f"if({name} IS NULL, {bit}, 0)" for name, bit in bits.items()
    )
    masked_columns = [
        f"if(mask & {bit} = 0, NULL, {name}) AS {name}" for name, bit in bits.items()
    ]
    return (
        cells.withColumn("mask", expr(f"explode(array({masks}))"))
        .filter(f"mask & ({null_mask}) = 0")
        .selectExpr(*masked_columns, *_METRIC_COLUMNS)
    )


def _sum_metrics(df: DataFrame) -> DataFrame:
    return df.groupBy(*_DIMENSION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


def _select_best_candidate(
    candidates: DataFrame, total_failures: int, min_gain: float
) -> Row | None:
    """Return the candidate with the highest likelihood gain, breaking ties by fewest conditions."""

    def log_likelihood_ratio(observed: Column, expected: Column) -> Column:
        return coalesce(observed * ln(try_divide(observed, expected)), lit(0.0))

    failures = col("failures")
    expected = col("expected")
    unmatched_gain = log_likelihood_ratio(
        total_failures - failures, total_failures - expected
    )
    gain = log_likelihood_ratio(failures, expected) + unmatched_gain
    num_conditions = sum(isnotnull(name).cast("int") for name in _DIMENSION_COLUMNS)
    return (
        candidates.filter((failures > expected) & (gain > min_gain))
        .orderBy(F.round(gain, 6).desc(), num_conditions, *_DIMENSION_COLUMNS)
        .first()
    )


def _matches_cause(cause: Row) -> Column:
    conditions = (
        col(name) == cause[name]
        for name in _DIMENSION_COLUMNS
        if cause[name] is not None
    )
    return reduce(operator.and_, conditions)


def _build_report(causes: DataFrame, total_tests: int) -> DataFrame:
    labels = [
        concat(lit(f"{name} "), col(name).cast("string")) for name in _DIMENSION_COLUMNS
    ]
    excess_failures = col("failures") * (1 - col("usual_share"))
    return causes.select(
        "place",
        concat_ws(", ", *labels).alias("cause"),
        *_DIMENSION_COLUMNS,
        "tests",
        "failures",
        try_divide(lit(1), "usual_share").alias("risk_ratio"),
        excess_failures.alias("excess_failures"),
        (100 * excess_failures / total_tests).alias("lost_yield_points"),
    )
