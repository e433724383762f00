"""Yield metrics. Rounded results are exact, so they do not depend on partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    log2,
    nullif,
    rint,
    stddev_samp,
    when,
)

# Below this magnitude, a value in millionths fits in 28 digits, leaving 10 digits of headroom for sums.
_DECIMAL_LIMIT = 1e22

_OVERFLOW_SCALE = 2.0**600


def row_count() -> Column:
    """Count all rows in the group."""
    return F.count(lit(1))


def pass_count() -> Column:
    """Count the group's passed tests. A null ``passed`` value is neither a pass nor a failure."""
    return count_if("passed")


def failure_count() -> Column:
    """Count the group's failed tests. A null ``passed`` value is neither a pass nor a failure."""
    return count_if(~col("passed"))


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if ``total`` is 0.

    Rounds half up to two decimals with integer arithmetic: 23 of 160 is 14.38 (doubles give 14.37).
    """
    return _divide_half_up(count * 10_000, total) / 100.0


def yield_pct() -> Column:
    """Compute the percentage of the group's tests that passed."""
    return percent(pass_count(), row_count())


def rounded_mean(value: Column) -> Column:
    """Compute the group's exact mean from six-decimal inputs, rounded half up to three decimals.

    Magnitudes of 1e22 or more have no fractional part to round. They are summed separately in double
    precision, along with NaN and infinity, and their contribution is added to the exact result.
    """
    fits_decimal = F.abs(value) < _DECIMAL_LIMIT
    count = nullif(F.count(value), lit(0))
    total = F.sum(when(fits_decimal, _to_millionths(value)).otherwise(0))
    biased_total = F.abs(total) + count * 500
    abs_mean = (
        (biased_total - biased_total % (count * 1000)) / count / 1_000_000
    ).cast("double")
    overflow_sum = F.sum(when(fits_decimal, 0.0).otherwise(value / _OVERFLOW_SCALE))
    return (
        when(total < 0, -abs_mean).otherwise(abs_mean)
        + overflow_sum / count * _OVERFLOW_SCALE
    )


def rounded_stddev(value: Column) -> Column:
    """Compute the group's sample stddev, rounded half up to three decimals, or null for one row."""
    unscaled_stddev = stddev_samp(value)
    # If the squares overflow, scale down the very large values and treat the rest as zero.
    scaled_value = when(F.abs(value) < 1e100, 0.0).otherwise(value / _OVERFLOW_SCALE)
    rescaled_stddev = stddev_samp(scaled_value) * _OVERFLOW_SCALE
    return F.round(
        when(unscaled_stddev < math.inf, unscaled_stddev).otherwise(rescaled_stddev), 3
    )


def stable_mean(value: Column) -> Column:
    """Compute the group's mean, avoiding floating-point error when all values are equal."""
    avg = F.avg(value)
    safe_avg = when(F.abs(avg) < math.inf, avg).otherwise(
        F.avg(value / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
    )
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(safe_avg)


def scale_factor(value: Column) -> Column:
    """Return a power-of-two divisor near the group's largest magnitude, so squares cannot overflow."""
    exponent = coalesce(floor(log2(F.max(F.abs(value)))), lit(0))
    return F.pow(lit(2.0), least(exponent, lit(1023)))


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products of counts stay exact beyond 64 bits."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(18, 0)")


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend * 2 + divisor, when(divisor != 0, divisor * 2))


def _to_millionths(value: Column) -> Column:
    """Convert a value to integer millionths, using the slower decimal cast only when needed."""
    scaled = rint(value * 1e6)
    is_exact = (scaled / 1e6 == value) & (F.abs(scaled) < 1e15)
    decimal_fallback = (value.cast("decimal(28, 6)") * 1_000_000).cast("decimal(28, 0)")
    return when(is_exact, scaled.cast("long")).otherwise(decimal_fallback)
