"""Row-level validation rules, and helpers to filter and count valid and rejected tests."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from yieldlab.functions.quoting import quote_literal
from yieldlab.operators.lookups import Lookup
from yieldlab.schema import RAW_COLUMNS

# Maps each rejection reason to the predicate that a valid row must satisfy.
Rules = Mapping[str, Column]

# A chip id is one capital letter and digits, a hyphen, and a serial number.
CHIP_ID_PATTERN = "^[A-Z][0-9]+-[0-9]+$"

# Allowed values, as a list or a single-column DataFrame.
AllowedValues = Sequence[str] | DataFrame

_MAX_LITERALS = 10_000


def not_null(column: str) -> Column:
    """Check that the column is not null; an empty string passes."""
    return col(column).isNotNull()


def matches(column: str, pattern: str) -> Column:
    """Check that the column matches a Java regular expression."""
    return col(column).rlike(pattern)


def at_least(column: str, minimum: float) -> Column:
    """Check that the column is at least ``minimum``. NaN passes, as Spark orders it highest."""
    # Parquet statistics can omit NaN, so a plain comparison might prune row groups containing it.
    return (col(column) >= minimum) | isnan(column)


def one_of(column: str, values: AllowedValues) -> Column:
    """Check that the column exactly matches one of ``values``."""
    return col(column).isin(values if isinstance(values, DataFrame) else list(values))


def standard_rules(approved_fabs: AllowedValues) -> Rules:
    """Return the five validation rules that a test must pass to be curated."""
    return {
        "event_id_null": not_null("event_id"),
        "chip_id_format": matches("chip_id", CHIP_ID_PATTERN),
        "measurement_null": not_null("measurement"),
        "measurement_negative": isnull("measurement") | at_least("measurement", 0),
        "fab_not_approved": one_of("fab", approved_fabs),
    }


def standard_rules_sql(approved_fabs_table: str) -> str:
    """Return ``standard_rules`` as a SQL predicate for views, which the catalog stores as text."""
    return (
        f"event_id IS NOT NULL AND chip_id RLIKE {quote_literal(CHIP_ID_PATTERN)} "
        "AND (measurement >= 0 OR isnan(measurement)) "
        f"AND fab IN (SELECT fab FROM {approved_fabs_table})"
    )


def build_allow_list(df: DataFrame, column: str) -> AllowedValues:
    """Build an allow-list in the cheapest form for its size; every form accepts the same rows.

    A short list becomes a literal filter that is pushed down to the file scan. A longer one stays
    a DataFrame and is joined, using a broadcast if its materialized size allows.
    """
    values = df.select(column).dropna()
    head = values.take(_MAX_LITERALS + 1)
    if len(head) <= _MAX_LITERALS:
        return sorted({value for (value,) in head})
    lookup = Lookup.stored(values.distinct())
    return broadcast(lookup.rows) if lookup.is_small else lookup.rows


def violates_rule(rule: Column) -> Column:
    """Check whether a row violates ``rule``. A null result counts as a violation."""
    return ~coalesce(rule, lit(False))


def is_valid(rules: Rules) -> Column:
    """Check whether a row passes every rule; the result is never null."""
    return coalesce(_combine_rules(rules), lit(False))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule, including duplicates."""
    return df.filter(_combine_rules(rules))


def filter_rejected_rows(
    raw: DataFrame, rules: Rules, distinct: bool = True
) -> DataFrame:
    """Return the raw columns of invalid rows, deduplicated unless ``distinct`` is False."""
    rejected = raw.filter(~is_valid(rules)).select(*RAW_COLUMNS)
    return rejected.distinct() if distinct else rejected


def count_validation_outcomes(raw: DataFrame, rules: Rules, *keys: str) -> DataFrame:
    """Count rows per ``keys`` and distinct ``reject`` record; ``reject`` is null for valid rows.

    Valid rows are aggregated map-side into one count, so only rejected records are shuffled.
    """
    reject = when(~is_valid(rules), struct(*RAW_COLUMNS)).alias("reject")
    return raw.select(*keys, reject).groupBy(*keys, "reject").count()


def summarize_validation_counts(outcome_counts: DataFrame, *keys: str) -> DataFrame:
    """Total the raw, valid, rejected and distinct rejected rows in ``count_validation_outcomes``."""

    def sum_counts_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return outcome_counts.groupBy(*keys).agg(
        sum_counts_where(lit(True)).alias("raw"),
        sum_counts_where(isnull("reject")).alias("valid"),
        sum_counts_where(isnotnull("reject")).alias("rejected"),
        count("reject").alias("rejected_distinct"),
    )


def _combine_rules(rules: Rules) -> Column:
    return reduce(operator.and_, rules.values(), lit(True))
