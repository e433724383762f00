"""Filters and sort orders shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, max_by, struct


def filter_failed(tests: DataFrame) -> DataFrame:
    """Keep failed tests; a null verdict does not count as a failure."""
    return tests.filter(~col("passed"))


def drop_nulls(tests: DataFrame, *columns: str) -> DataFrame:
    """Drop tests with a null in any of ``columns``."""
    return tests.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_finite_measurements(tests: DataFrame) -> DataFrame:
    """Keep tests with a finite measurement. Validation does not reject NaN or infinity."""
    return tests.filter(F.abs("measurement") < float("inf"))


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Build ascending sort keys (code point order, nulls last) for use in a total ordering."""
    return [asc_nulls_last(column) for column in columns]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group.

    Uses an aggregate rather than a window, so each task shuffles only one row per group.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "_winner.*")
