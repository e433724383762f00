"""Ingestion and data quality reports on raw data, including rows that fail validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from yieldlab.functions.metrics import row_count, to_wide_decimal
from yieldlab.functions.times import landing_date
from yieldlab.operators.enrichment import with_event_time
from yieldlab.operators.joins import prefilter_by_keys
from yieldlab.operators.json_lines import layout_fields, with_layout
from yieldlab.operators.selection import drop_nulls
from yieldlab.operators.validation import (
    AllowedValues,
    Rules,
    summarize_validation_counts,
    violates_rule,
    is_valid,
    one_of,
    count_validation_outcomes,
)
from yieldlab.schema import EVENT_COLUMNS
from yieldlab.sources.landing import folder_date


def landing_inventory(files: DataFrame) -> DataFrame:
    """Count files and bytes per day from the first landing date to the last, including empty days."""
    daily_stats = files.groupBy(
        folder_date(col("file_path")).alias("landing_date")
    ).agg(
        row_count().alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest_file_bytes"),
    )
    calendar = daily_stats.agg(
        sequence(F.min("landing_date"), F.max("landing_date")).alias("days")
    )
    # The full outer join keeps files outside any date folder, under a null date.
    return (
        calendar.select(explode("days").alias("landing_date"))
        .join(daily_stats, "landing_date", "full")
        .fillna(0, ["files", "bytes"])
    )


def landing_schema_drift(lines: DataFrame) -> DataFrame:
    """List each top-level field and JSON type in the raw lines, with first and last landing dates.

    Reading with the fixed schema silently drops new or renamed fields and nulls those whose type
    changed.
    """
    layouts = (
        with_layout(lines)
        .groupBy("layout")
        .agg(
            row_count().alias("line_count"),
            F.min(landing_date()).alias("first_landing_date"),
            F.max(landing_date()).alias("last_landing_date"),
        )
    )
    return (
        layouts.select("*", inline(layout_fields(col("layout"))))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_landing_date").alias("first_landing_date"),
            F.max("last_landing_date").alias("last_landing_date"),
        )
        .withColumn("in_schema", one_of("field_name", EVENT_COLUMNS))
    )


def load_audit_counts(raw: DataFrame, rules: Rules) -> DataFrame:
    """Count raw, valid and rejected rows per landing date, with grand totals under a null date."""
    raw_with_date = raw.withColumn("landing_date", landing_date())
    daily_counts = summarize_validation_counts(
        count_validation_outcomes(raw_with_date, rules, "landing_date"), "landing_date"
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in daily_counts.columns[1:]
    ]
    return daily_counts.unionByName(daily_counts.agg(*totals), allowMissingColumns=True)


def reject_reasons_daily(raw: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows that violate each validation rule, per landing date.

    ``sole_rows`` counts those that violate no other rule, which fixing this one issue would recover.
    """
    violation_flags = [violates_rule(rule).alias(name) for name, rule in rules.items()]
    pattern_counts = raw.groupBy(
        landing_date().alias("landing_date"), *violation_flags
    ).count()

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        pattern_counts.withColumn(
            "faults", sum(col(name).cast("int") for name in rules)
        )
        .unpivot(
            ["landing_date", "faults", "count"], list(rules), "rule_name", "broken"
        )
        .groupBy("landing_date", "rule_name")
        .agg(
            F.sum("count").alias("raw_rows"),
            count_rows_if(col("broken")).alias("broken_rows"),
            count_rows_if(col("broken") & (col("faults") == 1)).alias("sole_rows"),
        )
    )


def sensor_fault_days(
    raw: DataFrame,
    fabs: AllowedValues,
    baseline_days: int = 7,
    factor: int = 3,
    min_bad_readings: int = 3,
) -> DataFrame:
    """Compare daily null or negative readings per fab and test type with a trailing baseline.

    Validation removes these rows, so a failing sensor never shows in the yield. An alarm requires
    at least ``min_bad_readings`` such readings, at more than ``factor`` times their rate over the
    preceding ``baseline_days``.
    """
    readings = with_event_time(drop_nulls(raw.filter(one_of("fab", fabs)), "test_type"))
    is_bad_reading = isnull("measurement") | (col("measurement") < 0)
    date_window = Window.partitionBy("fab", "test_type").orderBy(
        unix_date("event_date")
    )

    def sum_over_baseline(count_col: str) -> Column:
        return coalesce(
            F.sum(count_col).over(date_window.rangeBetween(-baseline_days, -1)), lit(0)
        )

    exceeds_threshold = (
        to_wide_decimal("bad_readings") * to_wide_decimal("base_readings")
        > to_wide_decimal("base_bad") * to_wide_decimal("readings") * factor
    )
    return (
        drop_nulls(readings, "event_date")
        .groupBy("fab", "test_type", "event_date")
        .agg(
            row_count().alias("readings"),
            count_if(is_bad_reading).alias("bad_readings"),
        )
        .withColumns(
            {
                "base_readings": sum_over_baseline("readings"),
                "base_bad": sum_over_baseline("bad_readings"),
            }
        )
        .withColumn(
            "alarm", (col("bad_readings") >= min_bad_readings) & exceeds_threshold
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile nulls, exact distinct counts, skew and string quality for every column in one scan."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        return (
            (col(name) + 0.0 if dtype == "double" else col(name))
            .cast("string")
            .alias(name)
        )

    counts = (
        df.select(*(cast_to_string(name, dtype) for name, dtype in df.dtypes))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column appears even when the table is empty.
    placeholder_exprs = explode(lit(df.columns)), lit(None), lit(0)
    counts = counts.union(
        df.sparkSession.range(1, numPartitions=1).select(*placeholder_exprs)
    )
    value = col("value")

    def count_or_zero(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    string_metrics = {
        "empty_rows": F.sum(count_or_zero(value == "")),
        "padded_rows": F.sum(
            count_or_zero(value.startswith(" ") | value.endswith(" "))
        ),
        "non_ascii_rows": F.sum(count_or_zero(octet_length(value) > length(value))),
        "max_length": F.max(length(value)),
    }
    is_string = one_of("column_name", string_columns)
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        F.sum(count_or_zero(value.isNull())).alias("null_rows"),
        count(value).alias("distinct_values"),
        F.max(count_or_zero(value.isNotNull())).alias("top_value_rows"),
        *(
            when(is_string, metric).alias(name)
            for name, metric in string_metrics.items()
        ),
    )


def event_id_conflicts(raw: DataFrame) -> DataFrame:
    """Find duplicate event IDs and the fields that differ between their deliveries.

    An ID with one version has only exact duplicates; multiple versions need manual resolution.
    """
    fields = sorted(set(EVENT_COLUMNS) - {"event_id"})
    deliveries = drop_nulls(raw, "event_id").withColumn("id_hash", xxhash64("event_id"))
    # Duplicate IDs are rare, so find them by hash to avoid shuffling every full row twice.
    duplicate_hashes = deliveries.groupBy("id_hash").count().filter(col("count") > 1)
    versions = (
        prefilter_by_keys(deliveries, duplicate_hashes, ["id_hash"])
        .groupBy("event_id", *fields)
        .agg(
            row_count().alias("deliveries"),
            F.min(landing_date()).alias("first_landing_date"),
            F.max(landing_date()).alias("last_landing_date"),
        )
    )

    def name_if_conflicting(field: str) -> Column:
        is_partly_null = count(field).between(1, row_count() - 1)
        return when(is_partly_null | (F.min(field) != F.max(field)), field)

    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            row_count().alias("versions"),
            array_compact(array(*map(name_if_conflicting, fields))).alias(
                "differing_fields"
            ),
            F.min("first_landing_date").alias("first_landing_date"),
            F.max("last_landing_date").alias("last_landing_date"),
        )
        .filter(col("deliveries") > 1)
    )


def journal_reconciliation(
    journal: DataFrame, raw: DataFrame, rules: Rules
) -> DataFrame:
    """Reconcile the tester journal with raw data, marking tests loaded, altered, rejected or lost.

    Both sides may contain duplicate IDs, so they are unioned and aggregated rather than joined.
    """
    outcome_columns = ("event_id", "measurement", "passed")
    journal_events = journal.select(
        *outcome_columns, "tested_at", lit(True).alias("recorded")
    )
    prefiltered_raw = prefilter_by_keys(raw, journal, ["event_id"])
    raw_events = prefiltered_raw.select(
        *outcome_columns, is_valid(rules).alias("valid")
    )
    outcomes = (
        drop_nulls(
            journal_events.unionByName(raw_events, allowMissingColumns=True), "event_id"
        )
        .groupBy(*outcome_columns)
        .agg(
            bool_or("recorded").alias("recorded"),
            F.min("tested_at").alias("tested_at"),
            count("valid").alias("deliveries"),
            count_if("valid").alias("valid_deliveries"),
        )
    )
    status = (
        when(F.sum("deliveries") == 0, "lost")
        .when(F.sum("valid_deliveries") == 0, "rejected")
        .when(bool_or(col("recorded") & (col("valid_deliveries") > 0)), "loaded")
        .otherwise("altered")
    )
    return (
        outcomes.groupBy("event_id")
        .agg(
            bool_or("recorded").alias("recorded"),
            F.min("tested_at").alias("first_tested_at"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("valid_deliveries").alias("valid_deliveries"),
            status.alias("status"),
        )
        .filter("recorded")
        .drop("recorded")
    )
