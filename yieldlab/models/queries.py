"""Model entry points. Each function takes a Spark session and a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yieldlab.models import (
    change_points,
    factors,
    failure_risk,
    forecast,
    incidents,
    profiles,
    root_causes,
    screening,
)
from yieldlab.sources.dataset import Dataset


def yield_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fab's history into segments of stable yield."""
    return change_points.yield_change_points(Dataset(spark, data_dir).timed_tests())


def failure_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected failures per fab, chip type, test type and operator."""
    return factors.failure_factor_fit(Dataset(spark, data_dir).valid_tests())


def greedy_test_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily order each chip type's tests to detect failing chips early."""
    return screening.greedy_test_order(Dataset(spark, data_dir).failed_tests())


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures linked by a shared chip or operator within 30 minutes into incidents."""
    return incidents.failure_incidents(Dataset(spark, data_dir).failed_tests())


def predict_missing_verdicts(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 1, 12)
) -> DataFrame:
    """Predict failure probability for tests without a verdict, and recent tests for validation."""
    tests = Dataset(spark, data_dir).valid_tests()
    return failure_risk.predict_missing_verdicts(tests, train_before)


def chip_failure_risk(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 1, 12)
) -> DataFrame:
    """Predict each recent chip's probability of a later failure from its first ten minutes."""
    return failure_risk.chip_failure_risk(
        Dataset(spark, data_dir).timed_tests(), train_before
    )


def chip_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chips into four groups with similar readings."""
    return profiles.chip_profile_clusters(Dataset(spark, data_dir).valid_tests())


def predict_skipped_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each chip's peak clock from its other readings."""
    return profiles.predict_skipped_measurement(Dataset(spark, data_dir).valid_tests())


def multivariate_chip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag chips whose readings are multivariate outliers."""
    return profiles.multivariate_chip_outliers(Dataset(spark, data_dir).valid_tests())


def daily_yield_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 1, 19)
) -> DataFrame:
    """Forecast one week of daily yield per fab and chip type, and join the actuals."""
    return forecast.daily_yield_forecast(
        Dataset(spark, data_dir).timed_tests(), first_day
    )


def low_yield_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of dimension values that best explain yield loss."""
    return root_causes.low_yield_root_causes(Dataset(spark, data_dir).timed_tests())
