"""Schema evolution: parsing fields that testers added to or renamed in the nine-field schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from yieldlab.functions.evaluation import evaluate_once
from yieldlab.operators.json_lines import LINE_COLUMN
from yieldlab.schema import EVENT_SCHEMA, extend_schema

# JSON value types accepted for each column type, as named by ``schema_of_variant``.
_ACCEPTED_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}


@dataclass(frozen=True)
class AddedFields:
    """Additional columns, and aliases used as fallbacks when a standard field is null.

    Supported types are string, boolean, bigint and double, and structs and arrays of these. Missing
    or mistyped values become null at any nesting level.
    """

    schema: StructType = field(default_factory=StructType)
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_supported_type(self.schema)
        if unknown_fields := set(self.aliases) - set(EVENT_SCHEMA.names):
            raise ValueError(
                f"Only the standard fields have aliases, not {sorted(unknown_fields)}"
            )

    def read_from(self, raw_df: DataFrame, condition: Column) -> DataFrame:
        """Parse fields from ``line_text`` where ``condition`` holds; elsewhere new ones are null."""
        if not (field_names := [*self.schema.names, *self.aliases.values()]):
            return raw_df
        variant_schema = extend_schema(
            StructType(), **dict.fromkeys(field_names, VariantType())
        )
        variants = col("_added")
        columns = {
            f.name: _strict_cast(variants[f.name], f.dataType) for f in self.schema
        }
        for name, alias in self.aliases.items():
            columns[name] = coalesce(
                name, _strict_cast(variants[alias], EVENT_SCHEMA[name].dataType)
            )
        parsed_df = raw_df.withColumn(
            "_added",
            evaluate_once(when(condition, from_json(LINE_COLUMN, variant_schema))),
        )
        return parsed_df.withColumns(columns).drop("_added")


def _require_supported_type(data_type: DataType) -> None:
    if isinstance(data_type, StructType):
        for struct_field in data_type:
            _require_supported_type(struct_field.dataType)
    elif isinstance(data_type, ArrayType):
        _require_supported_type(data_type.elementType)
    elif data_type.simpleString() not in _ACCEPTED_JSON_TYPES:
        raise ValueError(f"A field cannot have the type {data_type.simpleString()}")


def _strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``. Unlike a plain cast, never coerce strings to numbers."""
    if isinstance(data_type, StructType):
        field_map = value.try_cast("map<string, variant>")
        typed_fields = (
            _strict_cast(field_map[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return when(field_map.isNotNull(), struct(*typed_fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda v: _strict_cast(v, data_type.elementType),
        )
    is_accepted = schema_of_variant(value).rlike(
        f"^({_ACCEPTED_JSON_TYPES[data_type.simpleString()]})"
    )
    return when(is_accepted, value.try_cast(data_type))
