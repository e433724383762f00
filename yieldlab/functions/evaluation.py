"""Helpers that prevent Spark from re-evaluating an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated only once per row when used in ``withColumn``.

    Catalyst inlines a column's expression into every filter on that column, repeating expensive
    work such as parsing. Wrapping it in a generator blocks this predicate pushdown.
    """
    return explode(array(expr))
