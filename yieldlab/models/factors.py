"""A multiplicative model of the effects of fab, chip type, test type and operator on failures."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from yieldlab.operators.joins import join_null_safe
from yieldlab.reports.breakdowns import aggregate_operator_counts
from yieldlab.sources.scratch import materialize

_WORKLOAD_COLUMNS = ["fab", "chip_type", "test_type"]

# Maximum change to the logarithm of a factor in one Newton step.
_MAX_STEP_SIZE = 0.5


def failure_factor_fit(
    tests: DataFrame, relative_error: float = 0.004, absolute_error: float = 0.08
) -> DataFrame:
    """Return observed and expected failures per combination, fitting one factor per column value.

    Iterative proportional fitting runs until, for every value of every column, expected failures
    match observed failures within either tolerance. All columns are rescaled together while that
    improves the fit. After that only the worst-fitting column is rescaled, which always converges.
    """
    cells = aggregate_operator_counts(tests).withColumn(
        "expected_failures", col("tests").cast("double")
    )
    rescale_all, previous_misfit = True, math.inf
    while True:
        cells = materialize(_fit_operators(cells))
        corrections = materialize(
            _compute_corrections(cells, relative_error, absolute_error)
        )
        worst_fit = corrections.orderBy(desc("misfit")).first()
        if worst_fit is None or worst_fit.misfit <= 1:
            return cells
        rescale_all = rescale_all and worst_fit.misfit < 0.99 * previous_misfit
        previous_misfit = worst_fit.misfit
        for column in _WORKLOAD_COLUMNS if rescale_all else [worst_fit.column]:
            ratios = corrections.filter(col("column") == column).select(
                "value", "ratio"
            )
            cells = (
                join_null_safe(cells, ratios.toDF(column, "ratio"), [column])
                .withColumn(
                    "expected_failures", col("expected_failures") * col("ratio")
                )
                .drop("ratio")
            )


def _fit_operators(cells: DataFrame) -> DataFrame:
    """Rescale expected failures to each operator's total. An operator has one row per workload."""
    operator_window = Window.partitionBy("operator_id")
    expected = col("expected_failures")
    ratio = try_divide(
        F.sum("failures").over(operator_window), F.sum(expected).over(operator_window)
    )
    return cells.withColumn("expected_failures", expected * zeroifnull(ratio))


def _compute_corrections(
    cells: DataFrame, relative_error: float, absolute_error: float
) -> DataFrame:
    """Compute the ``misfit`` (error / tolerance) and correction ``ratio`` per column and value.

    Most operators work at a single fab, so refitting them cancels nearly all of a proportional
    correction to that fab, and convergence would take hundreds of iterations. A Newton step
    compensates for this: ``response`` is the part of a change that remains after the refit.
    """
    row_expected = col("expected_failures")
    share = try_divide(
        row_expected,
        F.sum(row_expected).over(Window.partitionBy("operator_id", "column")),
    )
    failures = F.sum("failures")
    expected = F.sum("expected_failures")
    raw_ratio = zeroifnull(try_divide(failures, expected))
    step = F.abs(failures - expected) / greatest(2 * F.sum("response"), lit(1e-9))
    newton_ratio = exp(least(step, lit(_MAX_STEP_SIZE)))
    ratio = when(raw_ratio > 1, greatest(raw_ratio, newton_ratio)).otherwise(
        least(raw_ratio, 1 / newton_ratio)
    )
    tolerance = greatest(failures * relative_error, lit(absolute_error))
    return (
        cells.unpivot(
            ["operator_id", "failures", "expected_failures"],
            _WORKLOAD_COLUMNS,
            "column",
            "value",
        )
        .groupBy("operator_id", "column", "value")
        .agg(failures.alias("failures"), expected.alias("expected_failures"))
        .withColumn("response", row_expected * (1 - share))
        .groupBy("column", "value")
        .agg(
            ratio.alias("ratio"),
            (F.abs(expected - failures) / tolerance).alias("misfit"),
        )
    )
