"""Deterministic hashes that depend only on row content and are stable across task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from yieldlab.functions.quoting import quoted


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns. Any column name or data type is supported."""
    hash_inputs = [lit(seed)]
    for name, dtype in df.dtypes:
        column = col(quoted(name))
        is_hashable = "map<" not in dtype and "variant" not in dtype
        # Spark's hash skips nulls, so also hash a null indicator for each column.
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return xxhash64(*hash_inputs)
