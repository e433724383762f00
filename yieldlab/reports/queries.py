"""Report entry points. Each function takes a SparkSession and a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from yieldlab.operators.bloom import BloomTable
from yieldlab.reports import (
    bias,
    breakdowns,
    chips,
    estimates,
    intake,
    integrity,
    measurements,
    trends,
    yields,
)
from yieldlab.schema import EVENT_COLUMNS
from yieldlab.sources.dataset import Dataset
from yieldlab.sources.line_archive import aggregate_by_archived_file


def yield_by_fab_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate per fab and chip type, lowest first."""
    return yields.yield_by_fab_chip(Dataset(spark, data_dir).valid_tests())


def daily_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield per day and fab, ordered by date."""
    return yields.daily_yield_trend(Dataset(spark, data_dir).timed_tests())


def repeat_failure_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 chips by failure count at a single fab."""
    return yields.repeat_failure_chips(Dataset(spark, data_dir).failed_tests())


def test_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts and measurement statistics per test type and fab."""
    return yields.test_type_profile(Dataset(spark, data_dir).valid_tests())


def rolling_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day rolling and cumulative yield per fab and chip type."""
    return trends.rolling_yield(Dataset(spark, data_dir).timed_tests())


def yield_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily failure rates per fab and test type with their control limits."""
    return trends.yield_control_chart(Dataset(spark, data_dir).timed_tests())


def weekly_yield_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week yield change and product mix effect per fab."""
    return trends.weekly_yield_change(Dataset(spark, data_dir).timed_tests())


def hourly_yield_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test volume and yield per fab, weekday and hour."""
    return trends.hourly_yield_profile(Dataset(spark, data_dir).timed_tests())


def late_yield_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of late-arriving data on daily yield."""
    return trends.late_yield_restatement(Dataset(spark, data_dir).timed_tests())


def landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of landing lag in days per fab."""
    return trends.landing_delay_profile(Dataset(spark, data_dir).timed_tests())


def check_unit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measurement offsets between the fabs' testers on the same chips."""
    return bias.check_unit_offsets(Dataset(spark, data_dir).valid_tests())


def chip_weighted_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fab's reported yield with its yield when chips are weighted equally."""
    return bias.chip_weighted_yield(Dataset(spark, data_dir).valid_tests())


def reject_yield_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each fab's yield from excluding rows that fail validation."""
    dataset = Dataset(spark, data_dir)
    return bias.reject_yield_bias(
        dataset.raw_tests(), dataset.rules, dataset.approved_fabs
    )


def yield_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics by fab, family, test type and week, with all subtotals."""
    return breakdowns.yield_dashboard_cube(Dataset(spark, data_dir).curated_tests())


def fab_yield_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a fab's yield differs significantly from other fabs' for each chip type."""
    return breakdowns.fab_yield_gap(Dataset(spark, data_dir).valid_tests())


def failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the chip types and tests that account for most of each fab's failures."""
    return breakdowns.failure_pareto(Dataset(spark, data_dir).failed_tests())


def operator_failure_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operators with more failures than expected for their test mix."""
    return breakdowns.operator_failure_excess(Dataset(spark, data_dir).valid_tests())


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw files and bytes per landing day, including missing days."""
    part_files = (
        Dataset(spark, data_dir).restore_landing(keep_names=True).require_files()
    )
    return intake.landing_inventory(aggregate_by_archived_file(part_files))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new fields, renamed fields and type changes in the raw JSON."""
    return intake.landing_schema_drift(Dataset(spark, data_dir).landing_lines())


def load_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, valid and rejected rows per landing day and in total."""
    dataset = Dataset(spark, data_dir)
    return intake.load_audit_counts(dataset.raw_tests(), dataset.rules)


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per validation rule and landing day."""
    dataset = Dataset(spark, data_dir)
    return intake.reject_reasons_daily(dataset.raw_tests(), dataset.rules)


def sensor_fault_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with a spike in invalid measurements relative to the previous week."""
    dataset = Dataset(spark, data_dir)
    return intake.sensor_fault_days(dataset.raw_tests(), dataset.approved_fabs)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, distinct values, skew and text anomalies."""
    return intake.column_profile(
        Dataset(spark, data_dir).raw_tests().select(*EVENT_COLUMNS)
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs and the fields in which their records conflict."""
    return intake.event_id_conflicts(Dataset(spark, data_dir).raw_tests())


def journal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tester journal against the raw test events."""
    dataset = Dataset(spark, data_dir)
    return intake.journal_reconciliation(
        dataset.table("tester_journal"), dataset.raw_tests(), dataset.rules
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid tests, keeping the latest record for each."""
    return integrity.dedup_events(Dataset(spark, data_dir).valid_tests())


def chip_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chip IDs recorded at multiple fabs or with the wrong chip type."""
    return integrity.chip_identity_conflicts(Dataset(spark, data_dir).valid_tests())


def unchecked_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that validation misses and their effect on yield."""
    dataset = Dataset(spark, data_dir)
    return integrity.unchecked_defects(dataset.timed_tests(), dataset.families())


def fab_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a fab's tests."""
    return integrity.fab_silence_gaps(Dataset(spark, data_dir).timed_tests())


def worst_chips_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 chips by failure count per fab and week."""
    return chips.worst_chips_per_week(Dataset(spark, data_dir).failed_tests())


def chip_first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chip-level first-pass yield and final yield after retests."""
    return chips.chip_first_pass_yield(Dataset(spark, data_dir).timed_tests())


def chip_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chip's status after all retests."""
    return chips.chip_current_status(Dataset(spark, data_dir).timed_tests())


def retest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retest rates, delays and outcomes for failed tests."""
    return chips.retest_recovery(Dataset(spark, data_dir).timed_tests())


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chips with three or more consecutive failures of the same test."""
    return chips.failure_streaks(Dataset(spark, data_dir).timed_tests())


def cofailing_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tests that tend to fail on the same chips."""
    return chips.cofailing_test_pairs(Dataset(spark, data_dir).valid_tests())


def chip_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve for a chip's time to first failure."""
    return chips.chip_survival_curve(Dataset(spark, data_dir).timed_tests())


def measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per test type, fab and test result."""
    return measurements.measurement_quantiles(Dataset(spark, data_dir).valid_tests())


def measurement_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fab's measurements and failures in 50 shared bins per test type."""
    return measurements.measurement_histogram(Dataset(spark, data_dir).valid_tests())


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passing tests with outlier measurements."""
    return measurements.measurement_outliers(Dataset(spark, data_dir).valid_tests())


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week drift in the measurement distribution."""
    return measurements.measurement_drift(Dataset(spark, data_dir).timed_tests())


def measurement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measurement correlations between test types across each fab's chips."""
    return measurements.measurement_correlation(Dataset(spark, data_dir).valid_tests())


def approx_distinct_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct chip counts per fab by day, by week and overall."""
    dataset = Dataset(spark, data_dir)
    sketches = estimates.store_chip_sketches(
        dataset.timed_tests(), dataset.output("chip-sketches")
    )
    return estimates.approx_distinct_chips(sketches)


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of measurements per chip type and test."""
    return estimates.approx_measurement_quantiles(
        Dataset(spark, data_dir).valid_tests()
    )


def approx_most_tested_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: chips that account for a large share of all tests."""
    return estimates.approx_most_tested_chips(Dataset(spark, data_dir).valid_tests())


def approx_known_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify resent event IDs as definitely new or probably loaded using a Bloom filter."""
    dataset = Dataset(spark, data_dir)
    known_ids = BloomTable(spark, dataset.output("known-ids"))
    known_ids.build(dataset.valid_tests(), "event_id")
    return estimates.screen_resends(dataset.table("resent_tests"), known_ids)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible audit sample stratified by fab, chip type and test result."""
    return estimates.stratified_audit_sample(Dataset(spark, data_dir).valid_tests())
