"""Running totals and exact quantiles over groups of any size.

A window or ``percentile`` processes each group in a single task. Here the rows are split into range
partitions of similar size instead, so a skewed group spans many partitions. Each partition's
running totals are then offset by the subtotals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    spark_partition_id,
    when,
)

from yieldlab.functions.metrics import row_count
from yieldlab.operators.joins import join_null_safe
from yieldlab.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sum_columns: Sequence[str],
    partition_filter: Column | None = None,
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group total ``<column>_total``.

    ``order_by`` must be unique within a group. ``partition_filter`` selects the partitions to keep
    and can reference their ``<column>_before``, ``<column>_inside`` and ``<column>_total``.
    """
    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    repartitioned = df.repartitionByRange(*keys, order_by)
    materialized = materialize(repartitioned.withColumn("_slice", spark_partition_id()))

    group_window = Window.partitionBy(*keys)
    partition_totals = materialized.groupBy(*keys, "_slice").agg(
        *(F.sum(column).alias(f"{column}_inside") for column in sum_columns)
    )
    offsets = {}
    for column in sum_columns:
        subtotal = col(f"{column}_inside")
        offsets[f"{column}_before"] = (
            F.sum(subtotal).over(group_window.orderBy("_slice")) - subtotal
        )
        offsets[f"{column}_total"] = F.sum(subtotal).over(group_window)
    partition_totals = partition_totals.withColumns(offsets)
    if partition_filter is not None:
        partition_totals = partition_totals.filter(partition_filter)

    local_window = Window.partitionBy(*keys, "_slice").orderBy(order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return join_null_safe(materialized, partition_totals, [*keys, "_slice"]).select(
        *df.columns,
        *(
            (col(f"{column}_before") + F.sum(column).over(local_window)).alias(
                f"{column}_so_far"
            )
            for column in sum_columns
        ),
        *(f"{column}_total" for column in sum_columns),
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``value`` per group."""
    return df.groupBy(*keys, value.alias("value")).agg(row_count().alias("occurrences"))


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``size`` and named quantiles from the output of ``value_counts``.

    Quantile q is at position q * (size - 1) of the sorted values, with linear interpolation. Only
    the partitions that contain such a position are sorted.
    """
    size = col("occurrences_total")
    positions = {name: (size - 1) * float(q) for name, q in probabilities.items()}

    def contains_quantile(offset: Column, length: Column) -> Column:
        return exists(
            array(*positions.values()),
            lambda pos: (pos > offset - 1) & (pos < offset + length),
        )

    partition_filter = contains_quantile(
        col("occurrences_before"), col("occurrences_inside")
    )
    cumulative_counts = running_totals(
        counts, keys, "value", ["occurrences"], partition_filter
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("occurrences_so_far") > index, col("value")))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return cumulative_counts.groupBy(*keys).agg(
        F.max(size).alias("size"),
        *(interpolate(position).alias(name) for name, position in positions.items()),
    )
