"""Dead-letter storage: rejected rows as unpartitioned JSON Lines, plus rejection audit records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructType

from yieldlab.operators.joins import except_distinct
from yieldlab.operators.json_lines import LINE_COLUMN, parse_lines
from yieldlab.schema import RAW_COLUMNS, RAW_SCHEMA, extend_schema
from yieldlab.session import cached
from yieldlab.sources.files import Location
from yieldlab.sources.literals import create_empty_df

# Spark skips underscore-prefixed paths, so dead-letter reads exclude the audit records.
_EVIDENCE_DIR = "_evidence/lines"
_EVIDENCE_SCHEMA = (
    "file_path string, line_text string, copies long, reasons array<string>"
)


@dataclass(frozen=True)
class DeadLetters:
    """Storage for rows that fail validation, so that none are silently dropped."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all dead letters, returning the raw columns and each record's ``file_path``."""
        directory = Location(self.spark, self.path)
        if not directory.exists():
            return create_empty_df(
                self.spark, extend_schema(RAW_SCHEMA, file_path=StringType())
            )
        lines_df = self.spark.read.text(self.path, recursiveFileLookup=True).select(
            col("value").alias(LINE_COLUMN),
            directory.relative(col("_metadata.file_path")).alias("file_path"),
        )
        return parse_lines(lines_df, RAW_SCHEMA).drop("unread_text")

    def append(self, rejected_df: DataFrame) -> None:
        """Append rejected rows. Empty input does not create the directory."""
        if not rejected_df.isEmpty():
            rejected_df.select(*RAW_COLUMNS).hint("rebalance").write.json(
                self.path, mode="append"
            )

    def append_missing(self, rejected_df: DataFrame) -> None:
        """Append distinct rejected rows that are not already stored, so retries are idempotent."""
        Location(self.spark, self.path).commit_leftovers()
        with cached(
            except_distinct(rejected_df.select(*RAW_COLUMNS), self.read())
        ) as missing_df:
            self.append(missing_df)

    def append_evidence(self, rejected_df: DataFrame) -> None:
        """Append audit records: reject counts by ``file_path``, ``line_text`` and ``reasons``."""
        audit_df = rejected_df.groupBy("file_path", LINE_COLUMN, "reasons").agg(
            count("*").alias("copies")
        )
        audit_df.write.parquet(f"{self.path}/{_EVIDENCE_DIR}", mode="append")

    def evidence(self) -> DataFrame:
        """Read the audit records, deduplicated across repeated loads of the same file."""
        audit_dir = Location(self.spark, self.path) / _EVIDENCE_DIR
        return audit_dir.read_parquet(StructType.fromDDL(_EVIDENCE_SCHEMA)).distinct()
