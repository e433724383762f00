"""Table schemas, from the raw JSON to the gold summary."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def extend_schema(base: StructType, **fields: DataType) -> StructType:
    """Return a new schema with the given nullable fields appended to ``base``."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


def _schema(**fields: DataType) -> StructType:
    return extend_schema(StructType(), **fields)


# A single chip test event, as sent by a tester.
EVENT_SCHEMA = _schema(
    event_id=StringType(),
    chip_id=StringType(),
    chip_type=StringType(),
    fab=StringType(),
    test_type=StringType(),
    measurement=DoubleType(),
    passed=BooleanType(),
    timestamp=StringType(),
    operator_id=StringType(),
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# An event with its landing date partition columns.
RAW_SCHEMA = extend_schema(
    EVENT_SCHEMA, year=IntegerType(), month=IntegerType(), day=IntegerType()
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
LANDING_COLUMNS = ("year", "month", "day")

CURATED_SCHEMA = extend_schema(
    RAW_SCHEMA,
    family=StringType(),
    launch_year=StringType(),
    event_ts=TimestampNTZType(),
    event_date=DateType(),
)
CURATED_COLUMNS = tuple(CURATED_SCHEMA.names)

# Lineage columns identify the partial load or correction a stored row came from, if any.
STORED_SCHEMA = extend_schema(
    CURATED_SCHEMA, load_id=StringType(), resend_id=LongType()
)

GOLD_SCHEMA = _schema(
    fab=StringType(),
    chip_type=StringType(),
    family=StringType(),
    total_tests=LongType(),
    yield_pct=DoubleType(),
    avg_measurement=DoubleType(),
    event_date=DateType(),
)

FAB_SCHEMA = _schema(fab=StringType())
FAMILY_SCHEMA = _schema(
    chip_type=StringType(), family=StringType(), launch_year=StringType()
)
FAMILY_CHANGE_SCHEMA = extend_schema(
    FAMILY_SCHEMA, change_id=LongType(), changed_at=TimestampNTZType()
)

RESEND_SCHEMA = extend_schema(
    EVENT_SCHEMA,
    resend_id=LongType(),
    withdrawn=BooleanType(),
    sent_at=TimestampNTZType(),
)
JOURNAL_SCHEMA = extend_schema(
    StructType([field for field in EVENT_SCHEMA if field.name != "timestamp"]),
    tested_at=TimestampNTZType(),
)
LINE_ARCHIVE_SCHEMA = _schema(
    file_path=StringType(), line_no=LongType(), line_text=StringType()
)

# Test types expected for every chip.
STANDARD_TESTS = (
    "core_vmin",
    "idle_leakage",
    "junction_temp",
    "link_margin",
    "peak_clock",
)
