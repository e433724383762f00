"""Ordering tests to detect failing chips early."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
)

from yieldlab.functions.metrics import row_count
from yieldlab.operators.lookups import Lookup
from yieldlab.operators.selection import filter_failed, drop_nulls
from yieldlab.sources.scratch import materialize


def greedy_test_order(tests: DataFrame) -> DataFrame:
    """Order each chip type's test types by greedy set cover of its failing chips.

    Chips that fail the same set of tests are interchangeable, so they are aggregated to a count per
    failure pattern. Each iteration selects the next test for all chip types at once.
    """
    patterns = materialize(
        drop_nulls(filter_failed(tests), "chip_type", "test_type")
        .groupBy("chip_type", "chip_id")
        .agg(sort_array(collect_set("test_type")).alias("caught_by"))
        .groupBy("chip_type", "caught_by")
        .agg(row_count().alias("chips"))
    )
    selections = []
    while not selections or not patterns.isEmpty():
        next_test = Lookup.stored(_select_next_test(patterns))
        selections.append(
            next_test.rows.withColumn("pick_no", lit(len(selections) + 1))
        )
        is_uncovered = ~array_contains("caught_by", col("test_type"))
        uncovered = next_test.join_to(patterns, ["chip_type"]).filter(is_uncovered)
        patterns = materialize(uncovered.select(patterns.columns))

    chip_type_window = Window.partitionBy("chip_type")
    cumulative_chips = F.sum("new_chips").over(chip_type_window.orderBy("pick_no"))
    test_order = reduce(DataFrame.union, selections).select(
        "chip_type", "pick_no", "test_type", "new_chips"
    )
    return test_order.withColumn(
        "caught_share", cumulative_chips / F.sum("new_chips").over(chip_type_window)
    )


def _select_next_test(patterns: DataFrame) -> DataFrame:
    best_test = min_by("test_type", struct(-col("chips"), "test_type"))
    return (
        patterns.withColumn("test_type", explode("caught_by"))
        .groupBy("chip_type", "test_type")
        .agg(F.sum("chips").alias("chips"))
        .groupBy("chip_type")
        .agg(best_test.alias("test_type"), F.max("chips").alias("new_chips"))
    )
