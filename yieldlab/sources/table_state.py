"""Persistent state of a curated table: corrections and added fields.

A full reload replaces the table directory, so state is stored next to it in ``<table>_state``.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldlab.operators.added_fields import AddedFields
from yieldlab.operators.selection import get_latest_records
from yieldlab.schema import RESEND_SCHEMA, STORED_SCHEMA
from yieldlab.sources.batch_log import BatchLog
from yieldlab.sources.files import Location


def last_sent(changes: DataFrame) -> DataFrame:
    """Return the latest change for each event ID, breaking ties by ``resend_id``."""
    return get_latest_records(changes, ["event_id"], ["sent_at", "resend_id"])


@dataclass(frozen=True)
class TableState:
    """Persistent state of the curated table at ``table_path``."""

    spark: SparkSession
    table_path: str

    @property
    def changes(self) -> BatchLog:
        """Log of all merged corrections and withdrawals; the latest change per event is current."""
        changes_dir = self._folder / "changes"
        return BatchLog(self.spark, changes_dir.path, RESEND_SCHEMA.toDDL(), last_sent)

    def added_fields(self) -> AddedFields:
        """Return the fields that loads parse from raw lines in addition to the standard nine."""
        if not (version := self._fields_version()):
            return AddedFields()
        metadata = json.loads((self._folder / f"fields/{version}").read_text())
        return AddedFields(StructType.fromJson(metadata["schema"]), metadata["aliases"])

    def add_fields(self, new_fields: AddedFields) -> None:
        """Add fields to the schema for all subsequent loads. Existing fields cannot change type."""
        existing_fields = self.added_fields()
        fields_by_name = {
            field.name.lower(): field
            for field in (*STORED_SCHEMA, *existing_fields.schema)
        }
        for field in new_fields.schema:
            if fields_by_name.setdefault(field.name.lower(), field) != field:
                raise ValueError(f"The table already has another column {field.name}")
        schema = StructType(list(fields_by_name.values())[len(STORED_SCHEMA) :])
        metadata = {
            "schema": schema.jsonValue(),
            "aliases": {**existing_fields.aliases, **new_fields.aliases},
        }
        (self._folder / f"fields/{self._fields_version() + 1}").write_text(
            json.dumps(metadata)
        )

    @property
    def _folder(self) -> Location:
        return Location(self.spark, f"{self.table_path.rstrip('/')}_state")

    def _fields_version(self) -> int:
        return max(
            map(int, filter(str.isdecimal, (self._folder / "fields").names())),
            default=0,
        )
