"""Builders for synthetic test rows, tables and files."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yieldlab.operators.enrichment import with_event_time
from yieldlab.operators.validation import standard_rules
from yieldlab.plans.curation import Loader, curate
from yieldlab.schema import EVENT_COLUMNS, FAMILY_SCHEMA, RAW_SCHEMA

FABS = ("North", "South")
FAMILIES = (
    {"chip_type": "K1", "family": "Kite", "launch_year": "2020"},
    {"chip_type": "M2", "family": "Moth", "launch_year": "2022"},
)
START = datetime(2025, 12, 1)


def make_event(**changes: object) -> dict:
    """Build a valid raw test event, overriding the given fields."""
    return {
        "event_id": "e1",
        "chip_id": "K1-1",
        "chip_type": "K1",
        "fab": "North",
        "test_type": "core_vmin",
        "measurement": 0.7,
        "passed": True,
        "timestamp": "2025-12-01T10:00:00",
        "operator_id": "OPR1",
        "year": 2025,
        "month": 12,
        "day": 1,
        **changes,
    }


def at(**offset: float) -> str:
    """Return the ISO timestamp at the given offset from ``START``."""
    return (START + timedelta(**offset)).isoformat()


def make_json_line(**changes: object) -> str:
    """Serialize a valid test event as a JSON line, overriding or adding the given fields."""
    fields = {
        name: value for name, value in make_event().items() if name in EVENT_COLUMNS
    }
    return json.dumps({**fields, **changes})


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str = RAW_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_with_event_time(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return with_event_time(make_df(spark, rows))


def families(spark: SparkSession) -> DataFrame:
    return make_df(spark, FAMILIES, FAMILY_SCHEMA)


def curated(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return curate(make_df(spark, rows), standard_rules(FABS), families(spark))


def make_loader(spark: SparkSession, output_dir: Path) -> Loader:
    output_paths = str(output_dir / "curated"), str(output_dir / "dead")
    return Loader.at(*output_paths, standard_rules(FABS), families(spark))


def land(
    root: Path, day: date, lines: Iterable[str], name: str = "events.json"
) -> None:
    """Write one raw file to the given day's partition."""
    path = root / f"{day:year=%Y/month=%m/day=%d}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_parquet_files(root: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files visible to readers of the directory."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*.parquet"))
    return {str(path) for path in paths if not path.parts[0].startswith(("_", "."))}


def simulate_uncommitted_job(root: Path | str) -> None:
    """Move part files into ``_temporary`` to simulate a crash between task and job commit."""
    task_dir = Path(root, "_temporary/0/task_202501010000_0000_m_000000")
    for path in list(Path(root).rglob("*part-*")):
        target = task_dir / path.relative_to(root)
        target.parent.mkdir(parents=True, exist_ok=True)
        path.rename(target)


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in sorted order, nulls first."""
    return [value for (value,) in df.select(name).orderBy(name).collect()]
