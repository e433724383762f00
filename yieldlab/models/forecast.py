"""Forecasting daily yield per fab and chip type."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, greatest, least, lit, sequence

from yieldlab.functions.metrics import pass_count, row_count
from yieldlab.operators.selection import drop_nulls
from yieldlab.sources.scratch import materialize

# Prior strength: the number of non-passing tests at which a group's data outweighs its parent's.
_PRIOR_LOSSES = 30.0


def daily_yield_forecast(
    tests: DataFrame, first_day: date, days: int = 7, half_life_days: float = 4.0
) -> DataFrame:
    """Forecast yield for ``days`` from ``first_day`` using earlier data, and join the actuals.

    Yield shifts affect a whole fab, while a chip type's relative performance within the fab stays
    stable. The forecast loss rate is therefore the fab's recent loss rate times the chip type's
    long-run multiplier, adjusted by the pair's own recent results weighted by their volume.
    """
    daily_counts = materialize(
        drop_nulls(tests, "chip_type", "event_date")
        .groupBy("fab", "chip_type", "event_date")
        .agg(row_count().alias("tests"), pass_count().alias("passes"))
    )
    losses = col("tests") - col("passes")
    fab_day_window = Window.partitionBy("fab", "event_date")
    expected_losses = col("tests") * (
        F.sum(losses).over(fab_day_window) / F.sum("tests").over(fab_day_window)
    )
    decay_weight = F.pow(
        lit(0.5), datediff(lit(first_day), "event_date") / half_life_days
    )
    pair_stats = (
        daily_counts.filter(col("event_date") < first_day)
        # The minimum weight lets a fab without recent tests fall back on its full history.
        .withColumns(
            {"usual": expected_losses, "recency": greatest(decay_weight, lit(1e-9))}
        )
        .groupBy("fab", "chip_type")
        .agg(
            F.sum(losses).alias("losses"),
            F.sum("usual").alias("usual"),
            F.sum(col("recency") * losses).alias("recent_losses"),
            F.sum(col("recency") * col("tests")).alias("recent_tests"),
        )
    )

    chip_type_window = Window.partitionBy("chip_type")
    fab_window = Window.partitionBy("fab")
    chip_type_prior = _shrink_loss_ratio(
        F.sum("losses").over(chip_type_window),
        F.sum("usual").over(chip_type_window),
        lit(1),
    )
    multiplier = col("multiple")
    recent_tests = col("recent_tests")
    fab_loss_rate = F.sum("recent_losses").over(fab_window) / F.sum(
        recent_tests * multiplier
    ).over(fab_window)
    baseline_rate = multiplier * fab_loss_rate
    loss_rate = baseline_rate * _shrink_loss_ratio(
        col("recent_losses"), recent_tests * baseline_rate, lit(1)
    )
    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    join_keys = ["fab", "chip_type", "event_date"]
    return (
        pair_stats.withColumn(
            "multiple", _shrink_loss_ratio(col("losses"), col("usual"), chip_type_prior)
        )
        .withColumn("forecast_pct", 100 * (1 - least(loss_rate, lit(1.0))))
        .withColumn("event_date", explode(horizon))
        .join(daily_counts, join_keys, "left")
        .fillna(0, ["tests", "passes"])
        .select(*join_keys, "tests", "passes", "forecast_pct")
    )


def _shrink_loss_ratio(observed: Column, expected: Column, prior: Column) -> Column:
    """Return the observed-to-expected loss ratio, shrunk towards ``prior`` for small counts."""
    return (observed + _PRIOR_LOSSES * prior) / (expected + _PRIOR_LOSSES)
