"""Column expressions for small per-chip arrays with one element per test type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, size, struct, transform


def ordered_pairs(array: Column) -> Column:
    """Return an array of ``(a, b)`` structs pairing each element with every later element.

    The output size is quadratic in the array length. Use it only for small, bounded sets such as
    test types, never for the rows of a group.
    """

    def pair_with_subsequent(a: Column, index: Column) -> Column:
        subsequent = F.slice(array, index + 2, size(array))
        return transform(subsequent, lambda b: struct(a.alias("a"), b.alias("b")))

    return flatten(transform(array, pair_with_subsequent))
