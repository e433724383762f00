"""Registry and runner for reports and models that read a curated catalog table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yieldlab.models import (
    change_points,
    factors,
    failure_risk,
    forecast,
    incidents,
    limits,
    profiles,
    root_causes,
    screening,
)
from yieldlab.reports import (
    bias,
    breakdowns,
    chips,
    estimates,
    integrity,
    measurements,
    trends,
    yields,
)

# Reports and models whose only required input is the curated tests.
TABLE_REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        yields.yield_by_fab_chip,
        yields.daily_yield_trend,
        yields.repeat_failure_chips,
        yields.test_type_profile,
        yields.daily_yield_summary,
        trends.rolling_yield,
        trends.yield_control_chart,
        trends.weekly_yield_change,
        trends.hourly_yield_profile,
        trends.late_yield_restatement,
        trends.landing_delay_profile,
        bias.check_unit_offsets,
        bias.chip_weighted_yield,
        breakdowns.yield_dashboard_cube,
        breakdowns.fab_yield_gap,
        breakdowns.failure_pareto,
        breakdowns.operator_failure_excess,
        integrity.dedup_events,
        integrity.chip_identity_conflicts,
        integrity.fab_silence_gaps,
        chips.worst_chips_per_week,
        chips.chip_first_pass_yield,
        chips.chip_current_status,
        chips.retest_recovery,
        chips.failure_streaks,
        chips.cofailing_test_pairs,
        chips.chip_survival_curve,
        measurements.measurement_quantiles,
        measurements.measurement_histogram,
        measurements.measurement_outliers,
        measurements.measurement_drift,
        measurements.measurement_correlation,
        estimates.approx_measurement_quantiles,
        estimates.approx_most_tested_chips,
        estimates.stratified_audit_sample,
        limits.sigma_clipped_limits,
        change_points.yield_change_points,
        factors.failure_factor_fit,
        screening.greedy_test_order,
        incidents.failure_incidents,
        failure_risk.predict_missing_verdicts,
        failure_risk.chip_failure_risk,
        profiles.chip_profile_clusters,
        profiles.predict_skipped_measurement,
        profiles.multivariate_chip_outliers,
        forecast.daily_yield_forecast,
        root_causes.low_yield_root_causes,
    )
}


def run_report(
    spark: SparkSession, report: str, table: str, **parameters: object
) -> DataFrame:
    """Run the named report on a curated table. The table name may be database-qualified."""
    if report not in TABLE_REPORTS:
        raise ValueError(
            f"There is no report {report!r}; choose from {', '.join(TABLE_REPORTS)}"
        )
    return TABLE_REPORTS[report](spark.table(table), **parameters)
