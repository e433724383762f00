"""Skew handling for very large groups of identical rows, which hash partitioning cannot distribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, monotonically_increasing_id

from yieldlab.llm.stores import materialize
from yieldlab.operators.lookups import Lookup, join_lookup

# Groups with more rows than this are considered skewed and are split into parts of at most this size.
PART_ROWS = 10_000


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Split skewed groups into parts, adding ``is_crowded`` and ``before`` columns.

    ``counts`` holds the ``count`` of each group of ``keys``. ``is_crowded`` flags skewed groups, and
    ``before`` is the part's row offset within its group. A window partitioned by ``keys`` and
    ``before`` has at most ``PART_ROWS`` rows and can number a group of any size without gaps.
    Part assignment depends on row order, so the parts are materialized to keep counts and row
    numbers consistent across task retries.
    """
    default_columns = {"is_crowded": lit(False), "before": lit(0).cast("long")}
    skewed_keys = Lookup.stored(counts.filter(col("count") > PART_ROWS).select(*keys))
    if skewed_keys.rows.isEmpty():
        return rows.withColumns(default_columns)

    part_id = call_function("div", monotonically_increasing_id(), lit(PART_ROWS))
    skewed_df = materialize(
        skewed_keys.join_to(rows, keys, "semi").withColumn("part", part_id)
    )
    row_offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("part")) - col(
        "count"
    )
    parts_df = skewed_df.groupBy(*keys, "part").count()
    parts_df = parts_df.select(
        *keys, "part", lit(True).alias("is_crowded"), row_offset.alias("before")
    )
    unskewed_df = skewed_keys.join_to(rows, keys, "anti").withColumns(default_columns)
    return unskewed_df.unionByName(
        join_lookup(skewed_df, parts_df, [*keys, "part"]).drop("part")
    )
