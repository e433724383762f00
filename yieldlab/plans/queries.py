"""Batch jobs over a dataset directory. Each writes to scratch storage and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from yieldlab.functions.metrics import row_count
from yieldlab.functions.times import landing_date
from yieldlab.plans import backlog, corrections, daily
from yieldlab.plans.curation import Loader, curate, curate_files, reload_all
from yieldlab.plans.deliveries import HELD, DeliveryQualityGate
from yieldlab.plans.gold import GOLD_TABLE, build_gold
from yieldlab.schema import CURATED_COLUMNS, EVENT_COLUMNS, RAW_COLUMNS
from yieldlab.sources.dataset import Dataset
from yieldlab.sources.line_archive import aggregate_by_archived_file, archived_path
from yieldlab.sources.partitioned import curated_table


def create_scratch_loader(dataset: Dataset) -> Loader:
    """Create a loader that uses the dataset's rules and lookup and writes to new scratch paths."""
    output_paths = dataset.output("curated"), dataset.output("dead-letters")
    return Loader.at(*output_paths, dataset.rules, dataset.families())


def curated_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated and enriched raw tests without writing them."""
    dataset = Dataset(spark, data_dir)
    return curate(dataset.raw_tests(), dataset.rules, dataset.families())


def curate_raw_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job on the raw JSON files and return the curated table."""
    dataset = Dataset(spark, data_dir)
    raw_path = dataset.restore_landing().path
    curated_path = dataset.output("curated")
    curate_files(
        spark,
        raw_path,
        curated_path,
        dataset.output("dead-letters"),
        dataset.rules,
        dataset.families(),
    )
    return curated_table(spark, curated_path).read().select(*CURATED_COLUMNS)


def daily_load_and_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily full reload and return the saved yield per fab."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.restore_landing()
    loader = create_scratch_loader(dataset)
    result = daily.daily_load(
        landing, loader, dataset.new_database(), dataset.output("results")
    )
    return result.summary.rows


def rebuild_raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, including the catalog update and reports, and return the gold table."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.restore_landing()
    loader = create_scratch_loader(dataset)
    output_paths = dataset.output("gold"), dataset.output("results")
    return daily.rebuild(landing, loader, dataset.new_database(), *output_paths).gold


def daily_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table: test count, yield and mean measurement per fab, chip type and day."""
    dataset = Dataset(spark, data_dir)
    table_name = f"{dataset.new_database()}.{GOLD_TABLE}"
    return build_gold(dataset.curated_tests(), table_name, dataset.output("gold"))


def yield_by_fab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yield-per-fab query on a database of the valid tests and return the saved result."""
    dataset = Dataset(spark, data_dir)
    database = dataset.database_with_valid_tests(daily.CURATED_TABLE)
    return daily.summarize_fabs(spark, database, dataset.output("results")).rows


def dead_letter_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return the raw text, source file and reasons for each rejected line."""
    dataset = Dataset(spark, data_dir)
    loader = create_scratch_loader(dataset)
    reload_all(dataset.restore_landing(keep_names=True), loader)
    evidence = loader.dead_letters.evidence()
    return aggregate_by_archived_file(evidence, "line_text", "reasons").select(
        *evidence.columns
    )


def publish_checked_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all deliveries, release the earliest held one, and return statuses and row counts."""
    dataset = Dataset(spark, data_dir)
    gate = DeliveryQualityGate(
        create_scratch_loader(dataset), dataset.output("deliveries")
    )
    gate.check(dataset.raw_tests())
    (earliest,) = (
        gate.statuses().filter(col("status") == HELD).agg(F.min("landing_date")).first()
    )
    if earliest is not None:
        gate.release(earliest)
    deliveries = gate.statuses()
    for count_col, table in {
        "curated_rows": gate.loader.curated,
        "held_rows": gate.held,
    }.items():
        by_date = table.read().groupBy(landing_date().alias("landing_date"))
        deliveries = deliveries.join(
            by_date.agg(row_count().alias(count_col)), "landing_date", "left"
        )
    return deliveries.fillna(0)


def dead_letter_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the dead-letter backlog and return the deduplicated records."""
    dataset = Dataset(spark, data_dir)
    dead_letters = dataset.restore_backlog().read()
    dead_letters = dead_letters.withColumn("file_path", archived_path(col("file_path")))
    return backlog.compact_dead_letters(dead_letters, dataset.output("compacted"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters with case and whitespace normalized, and return the recovered rows."""
    dataset = Dataset(spark, data_dir)
    loader = create_scratch_loader(dataset)
    backlog.replay_dead_letters(
        dataset.restore_backlog().read(), loader, dataset.approved_fabs
    )
    return loader.curated.read().select(*RAW_COLUMNS, "family", "event_date")


def upsert_resent_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrected, new and withdrawn tests and return the updated curated table."""
    dataset = Dataset(spark, data_dir)
    loader = create_scratch_loader(dataset)
    loader.curated.overwrite(dataset.curated_tests())
    corrections.merge_resends(loader, dataset.table("resent_tests"))
    return loader.curated.read().select(*EVENT_COLUMNS, "event_date", "resend_id")


def resend_yield_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the resent tests would change each fab's daily yield."""
    dataset = Dataset(spark, data_dir)
    return corrections.preview_resends(
        dataset.timed_tests(), dataset.table("resent_tests"), dataset.rules
    )


def family_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lookup and return each chip type's old and new values and re-enriched test count."""
    dataset = Dataset(spark, data_dir)
    curated = dataset.store_curated()
    old_lookup = dataset.families()
    changes = dataset.table("family_changes")
    new_lookup = corrections.update_families(
        curated, old_lookup, changes, dataset.output("families")
    )
    test_counts = (
        curated.read().groupBy(*new_lookup.columns).agg(row_count().alias("tests"))
    )
    chip_type_counts = (
        test_counts.unionByName(new_lookup.withColumn("tests", lit(0)))
        .groupBy(*new_lookup.columns)
        .agg(F.sum("tests").alias("tests"))
    )
    old_values = old_lookup.withColumnsRenamed(
        {"family": "old_family", "launch_year": "old_launch_year"}
    )
    is_changed = expr("NOT (family <=> old_family AND launch_year <=> old_launch_year)")
    return chip_type_counts.join(old_values, "chip_type", "left").select(
        *old_values.columns,
        "family",
        "launch_year",
        "tests",
        is_changed.alias("changed"),
    )
