"""Run SQL statements, save results as CSV and fetch saved results by ID."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, to_json

from yieldlab.functions.quoting import quoted
from yieldlab.sources.files import Location, escape_glob

log = logging.getLogger(__name__)

# CSV options that round-trip strings and timestamps exactly. Null is written as \N because a row
# with a single empty field would be a blank line, which the reader skips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Strings that could be read as null or a blank line are escaped with an extra leading backslash.
_AMBIGUOUS_TEXT_PATTERN = r"(\\++N|\\*+[\x00-\x20]++)\z"
_SCHEMA_FILE = "_schema"


@dataclass(frozen=True)
class SavedResult:
    """A saved result: its ID (also the directory name), its path and the rows read from it."""

    result_id: str
    path: str
    rows: DataFrame


def save_result(df: DataFrame, results_path: str, label: str) -> SavedResult:
    """Write ``df`` as CSV with a header to a new timestamped directory and log the result ID.

    Arrays, maps and structs are serialized as JSON strings.
    """
    result_id = f"{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    result_dir = Location(df.sparkSession, results_path) / result_id
    nested_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    flat_df = df.withColumns({name: to_json(quoted(name)) for name in nested_columns})
    escaped_df = _replace_in_string_columns(
        flat_df, rf"\A{_AMBIGUOUS_TEXT_PATTERN}", r"\\$1"
    )
    escaped_df.write.options(**_CSV_OPTIONS).csv(result_dir.path)
    (result_dir / _SCHEMA_FILE).write_text(flat_df.schema.toNullable().toDDL())
    log.info("Saved result %s in %s", result_id, results_path)
    return fetch_result(df.sparkSession, results_path, result_id)


def fetch_result(spark: SparkSession, results_path: str, result_id: str) -> SavedResult:
    """Load a result saved by any session, restoring its original column types."""
    result_dir = Location(spark, results_path) / result_id
    reader = spark.read.options(**_CSV_OPTIONS).schema(
        (result_dir / _SCHEMA_FILE).read_text()
    )
    df = _replace_in_string_columns(
        reader.csv(escape_glob(result_dir.path)),
        rf"\A\\{_AMBIGUOUS_TEXT_PATTERN}",
        "$1",
    )
    return SavedResult(result_id, result_dir.path, df)


def run_sql(
    spark: SparkSession, sql: str, database: str, results_path: str
) -> SavedResult | None:
    """Run a statement against a database and save its result, if any. Exceptions propagate."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        result_df = spark.sql(sql)
        return (
            save_result(result_df, results_path, "query") if result_df.columns else None
        )
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {c: regexp_replace(quoted(c), pattern, replacement) for c in string_columns}
    )
