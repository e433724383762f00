"""Date and timestamp expressions. Values are naive UTC, regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    datediff,
    expr,
    format_string,
    lit,
    make_date,
    octet_length,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    translate,
    trunc,
    unix_micros,
    when,
)

# Accepted ISO-8601 formats. Spark's cast alone would also accept a year-only string, or a
# time-only string, which it resolves against the date the job runs.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NAIVE_TIMESTAMP_PATTERN = rf"^\s*{_DATE_PATTERN}(?:{_TIME_PATTERN})?\s*$"
_OFFSET_TIMESTAMP_PATTERN = rf"^\s*{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\s*$"


def parse_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC timestamp, or null if invalid. Assume UTC if it has no offset."""
    # Spark only parses an offset that follows a seconds field.
    with_seconds = regexp_replace(text, r"([T ]\d\d:\d\d)([Z+-])", "$1:00$2")
    epoch_micros = unix_micros(with_seconds.try_cast("timestamp"))
    utc_ts = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    is_naive = _has_iso_seconds_format(text) | text.rlike(_NAIVE_TIMESTAMP_PATTERN)
    return when(is_naive, text.try_cast("timestamp_ntz")).when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), utc_ts
    )


def format_iso_seconds(timestamp: Column) -> Column:
    """Format a UTC timestamp as ``YYYY-MM-DDTHH:MM:SS``, truncating fractional seconds."""
    # date_format converts through the session time zone, which shifts timestamps in a DST gap.
    return translate(substring_index(timestamp.cast("string"), ".", 1), " ", "T")


def date_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Return the zero-padded year, month and day landing partition columns for a timestamp."""
    partition_date = timestamp.cast("date")
    return {
        "year": format_string("%04d", F.year(partition_date)),
        "month": format_string("%02d", F.month(partition_date)),
        "day": format_string("%02d", F.day(partition_date)),
    }


def landing_date() -> Column:
    """Build a row's landing date from its year, month and day columns."""
    return make_date("year", "month", "day")


def landed_since(start: date) -> Column:
    """Return a filter for rows that landed on or after ``start``. Supports partition pruning."""
    year = col("year")
    month = col("month")
    day = col("day")
    month_day_filter = (month > start.month) | (
        (month == start.month) & (day >= start.day)
    )
    return (year > start.year) | ((year == start.year) & month_day_filter)


def landing_lag_days() -> Column:
    """Return the days from ``event_date`` to the landing date, or null if ``event_date`` is null."""
    return datediff(landing_date(), "event_date")


def is_late() -> Column:
    """Check whether a test landed after its ``event_date``. False if ``event_date`` is null."""
    return coalesce(landing_lag_days() > 0, lit(False))


def week_start(date_col: Column | str = "event_date") -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in decimal seconds."""
    return (end - start).cast("decimal(19, 6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '-0001-01-01'")).cast("long")
    return call_function("div", seconds, lit(int(width.total_seconds())))


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def _has_iso_seconds_format(text: Column) -> Column:
    """Check for the ``YYYY-MM-DDTHH:MM:SS`` format. This fast path lets most rows skip the regex."""
    raw_bytes = text.cast("binary")
    separators = concat(
        *(substring(raw_bytes, position, 1) for position in (5, 8, 11, 14, 17))
    )
    ends_in_digit = substring(raw_bytes, 19, 1).between(b"0", b"9")
    return (octet_length(text) == 19) & (separators == b"--T::") & ends_in_digit
