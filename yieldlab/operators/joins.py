"""Joins and set differences that handle null, duplicate and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, xxhash64

from yieldlab.operators.lookups import join_lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``.

    The result keeps the key columns from the left side.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows of ``df`` whose ``keys`` are definitely not in ``keys_df``.

    The semi join uses an 8-byte hash of the keys to keep the lookup side small. Hash collisions
    cause false positives, so use this only as an optimisation before an exact operation.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    hashes = keys_df.select(key_hash).distinct()
    return join_lookup(df.select("*", key_hash), hashes, ["_hash"], "semi").drop(
        "_hash"
    )


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct ``left`` rows not in ``right``, deduplicating map-side before one shuffle."""
    combined = left.withColumn("_known", lit(False)).union(
        right.select(*left.columns, lit(True))
    )
    distinct = combined.groupBy(*left.columns).agg(bool_or("_known").alias("_known"))
    return distinct.filter(~col("_known")).drop("_known")
