"""Yield trend reports. Window functions run on daily or weekly aggregates, never on test rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    struct,
    try_element_at,
    try_multiply,
    unix_date,
    weekday,
    when,
)

from yieldlab.functions.metrics import (
    failure_count,
    pass_count,
    percent,
    row_count,
    to_wide_decimal,
    yield_pct,
)
from yieldlab.functions.times import is_late, landing_lag_days, week_start
from yieldlab.operators.selection import drop_nulls


def rolling_yield(tests: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling yield over ``window_days`` and cumulative yield per fab and chip type.

    Pools test counts instead of averaging daily yields, so a low-volume day cannot skew the trend.
    """
    daily_df = (
        drop_nulls(tests, "event_date")
        .groupBy("fab", "chip_type", "event_date")
        .agg(row_count().alias("tests"), pass_count().alias("passes"))
    )
    cumulative_window = Window.partitionBy("fab", "chip_type").orderBy("day_no")
    windows = {
        "window": cumulative_window.rangeBetween(1 - window_days, 0),
        "to_date": cumulative_window,
    }
    metrics = []
    for name, window in windows.items():
        total = F.sum("tests").over(window)
        pass_pct = percent(F.sum("passes").over(window), total)
        metrics += [total.alias(f"{name}_tests"), pass_pct.alias(f"{name}_yield_pct")]
    return daily_df.withColumn("day_no", unix_date("event_date")).select(
        "fab", "chip_type", "event_date", "tests", *metrics
    )


def yield_control_chart(
    tests: DataFrame, sigmas: int = 3, alarm_run: int = 8
) -> DataFrame:
    """Build a p-chart of daily failure rates per fab and test type.

    A day raises an alarm if its rate exceeds the upper control limit, or if it completes a run of
    at least ``alarm_run`` consecutive charted days above the center line.
    """
    series_window = Window.partitionBy("fab", "test_type")
    date_window = series_window.orderBy("event_date")
    daily_df = (
        drop_nulls(tests, "event_date")
        .groupBy("fab", "test_type", "event_date")
        .agg(row_count().alias("tests"), failure_count().alias("failures"))
        .withColumns(
            {
                "all_tests": F.sum("tests").over(series_window),
                "all_failures": F.sum("failures").over(series_window),
                "day_no": row_number().over(date_window),
            }
        )
    )

    # Compare without division or square roots, so rounding cannot flag a day exactly on a limit.
    excess = to_wide_decimal("failures") * to_wide_decimal(
        "all_tests"
    ) - to_wide_decimal("tests") * to_wide_decimal("all_failures")
    variance = (
        to_wide_decimal("tests")
        * to_wide_decimal("all_failures")
        * (to_wide_decimal("all_tests") - to_wide_decimal("all_failures"))
    )
    outside_limits = coalesce(
        try_multiply(excess, excess) > variance * sigmas**2, lit(True)
    )
    last_reset_day = F.max(when(excess <= 0, col("day_no")).otherwise(0)).over(
        date_window
    )
    center = col("all_failures") / col("all_tests")
    return daily_df.withColumn("run_length", col("day_no") - last_reset_day).select(
        "fab",
        "test_type",
        "event_date",
        "tests",
        "failures",
        center.alias("center"),
        (center + sigmas * sqrt(center * (1 - center) / col("tests"))).alias(
            "upper_limit"
        ),
        "run_length",
        (((excess > 0) & outside_limits) | (col("run_length") >= alarm_run)).alias(
            "alarm"
        ),
    )


def weekly_yield_change(tests: DataFrame) -> DataFrame:
    """Compare each fab's yield week over week and isolate the product mix effect.

    ``mix_only_pct`` is the yield with this week's mix and the previous week's yield per chip type.
    """
    chip_type_df = (
        drop_nulls(tests, "event_date")
        .groupBy("fab", "chip_type", week_start().alias("week_start"))
        .agg(row_count().alias("tests"), pass_count().alias("passes"))
    )
    pass_pct = 100.0 * col("passes") / col("tests")
    weekly_df = (
        chip_type_df.withColumn(
            "kept_pct",
            coalesce(_previous_week_value(pass_pct, "fab", "chip_type"), pass_pct),
        )
        .groupBy("fab", "week_start")
        .agg(
            F.sum("tests").alias("tests"),
            F.sum("passes").alias("passes"),
            (F.sum(col("kept_pct") * col("tests")) / F.sum("tests")).alias(
                "mix_only_pct"
            ),
        )
    )
    return weekly_df.withColumn(
        "previous_pct", _previous_week_value(pass_pct, "fab")
    ).select(
        "fab",
        "week_start",
        "tests",
        pass_pct.alias("current_pct"),
        "previous_pct",
        when(isnotnull("previous_pct"), col("mix_only_pct")).alias("mix_only_pct"),
    )


def hourly_yield_profile(tests: DataFrame) -> DataFrame:
    """Compute volume and yield per fab for all 168 hours of the week to show shift effects."""
    hour_of_week = weekday("event_date") * 24 + F.hour("event_ts")
    hourly_df = (
        drop_nulls(tests, "event_ts")
        .groupBy("fab", hour_of_week.alias("hour_of_week"))
        .agg(
            struct(
                row_count().alias("tests"),
                failure_count().alias("failures"),
                yield_pct().alias("yield_pct"),
            ).alias("cell")
        )
    )
    per_fab_df = hourly_df.groupBy("fab").agg(
        map_from_entries(collect_list(struct("hour_of_week", "cell"))).alias("week")
    )
    hour = col("hour_of_week")
    metrics = try_element_at("week", hour)
    return per_fab_df.withColumn(
        "hour_of_week", explode(sequence(lit(0), lit(167)))
    ).select(
        "fab",
        (floor(hour / 24) + 1).cast("int").alias("day_of_week"),
        (hour % 24).alias("hour_of_day"),
        coalesce(metrics["tests"], lit(0)).alias("tests"),
        coalesce(metrics["failures"], lit(0)).alias("failures"),
        metrics["yield_pct"].alias("yield_pct"),
    )


def late_yield_restatement(tests: DataFrame) -> DataFrame:
    """Compare daily yield as first reported with yield including late-arriving data.

    A large difference means the fab's initial yield is too unreliable to act on.
    """
    is_on_time = ~is_late()
    return (
        drop_nulls(tests, "event_date")
        .groupBy("event_date", "fab")
        .agg(
            row_count().alias("tests"),
            count_if(is_late()).alias("late_tests"),
            F.max(landing_lag_days()).alias("max_lag_days"),
            percent(count_if(is_on_time & col("passed")), count_if(is_on_time)).alias(
                "first_yield_pct"
            ),
            yield_pct().alias("yield_pct"),
        )
    )


def landing_delay_profile(tests: DataFrame) -> DataFrame:
    """Compute test count, yield and cumulative arrival percentage per fab and lag in days.

    Use this to determine when daily yield is final and how long a backfill's lookback must be.
    """
    fab_window = Window.partitionBy("fab")
    arrived_pct = percent(
        F.sum("tests").over(fab_window.orderBy("lag_days")),
        F.sum("tests").over(fab_window),
    )
    return (
        drop_nulls(tests, "event_date")
        .groupBy("fab", landing_lag_days().alias("lag_days"))
        .agg(row_count().alias("tests"), yield_pct().alias("yield_pct"))
        .withColumn("arrived_pct", arrived_pct)
    )


def _previous_week_value(value: Column, *keys: str) -> Column:
    """Return ``value`` for the calendar week before ``week_start``, or null if it has no row."""
    week_window = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
    return first(value).over(week_window.rangeBetween(-7, -7))
