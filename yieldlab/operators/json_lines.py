"""JSON Lines parsing that produces exactly one row per non-blank line.

Spark's JSON file reader expands a top-level array into any number of rows and ignores anything
after the first object on a line. Either would break row count reconciliation for a load, so lines
are read as text and parsed here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    left,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    sha1,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from yieldlab.functions.evaluation import evaluate_once
from yieldlab.schema import extend_schema

LINE_COLUMN = "line_text"
_CORRUPT_RECORD_COLUMN = "_misfit"
_END_MARKER = "_end"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# JSON has no numeric literals for these values, so they are encoded as strings.
_NON_FINITE_VALUES = ["NaN", "Infinity", "-Infinity"]
# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``line_text`` with the ``schema`` fields and ``unread_text``, dropping blank lines.

    Missing fields and type mismatches become null, as do all fields of a line that is not a JSON
    object. ``unread_text`` holds the raw line if it is not an object or has a type mismatch.
    Numbers in string fields keep their original formatting, even when nested in an object or array.
    """
    return parse_and_diagnose(lines, schema).drop(LINE_COLUMN, "is_object", "mistyped")


def parse_and_diagnose(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse like ``parse_lines``, also returning the raw line, ``is_object`` and ``mistyped``."""
    line = col(LINE_COLUMN)
    typed = col("_typed")
    raw = col("_written")
    as_typed = from_json(
        line,
        extend_schema(schema, **{_CORRUPT_RECORD_COLUMN: StringType()}),
        _STRICT_JSON_OPTIONS,
    )
    matches_schema = typed[_CORRUPT_RECORD_COLUMN].isNull()
    # Skip the strict object check if the line matches the schema and ends at its only closing brace.
    ends_at_first_brace = octet_length(
        substring_index(line, "}", 1)
    ) + 1 == octet_length(line)
    is_object = (matches_schema & ends_at_first_brace) | _parse_json_object(
        line, f"struct<{_END_MARKER}: string>"
    ).isNotNull()

    # The parser reformats decimals and -0. Reparse as strings if that is possible or the schema mismatches.
    string_values = [
        typed[field.name] for field in schema if field.dataType == StringType()
    ]
    concatenated = concat_ws(" ", *string_values)
    is_nested = concatenated.contains('"') | concatenated.contains("[")
    maybe_reformatted = (
        concatenated.contains(".") | is_nested | lit("0").isin(string_values)
    )
    string_schema = extend_schema(
        StructType(), **dict.fromkeys(schema.names, StringType())
    )
    # Quote each number and tag both ends with the line's digest, which no real string contains.
    tag = col("_tag")
    tagged = regexp_replace(
        line, _NEXT_NUMBER_PATTERN, format_string('$1"%s$2_%s"', tag, tag)
    )
    as_raw = from_json(tagged, string_schema, _STRICT_JSON_OPTIONS)
    tag_pattern = format_string('["_]?%s"?', tag)

    def extract_value(field: StructField) -> Column:
        value, text = typed[field.name], raw[field.name]
        if field.dataType == StringType():
            value = coalesce(regexp_replace(text, tag_pattern, ""), value)
        elif field.dataType == DoubleType():
            value = when(text.isin(_NON_FINITE_VALUES), text.cast("double")).otherwise(
                value
            )
        return when(col("is_object"), value)

    values = {field.name: extract_value(field) for field in schema}
    type_errors = (
        when(values[name].isNull() & raw[name].isNotNull(), name) for name in values
    )
    mistyped = when(~matches_schema, array_compact(array(*type_errors))).otherwise(
        array()
    )
    parsed = (
        lines.filter(line.startswith("{") | line.rlike(r"(?U)\S"))
        .withColumn("_typed", as_typed)
        .withColumn("is_object", evaluate_once(is_object))
        .withColumn(
            "_tag",
            evaluate_once(
                when(
                    col("is_object") & (~matches_schema | maybe_reformatted), sha1(line)
                )
            ),
        )
        .withColumn("_written", evaluate_once(when(tag.isNotNull(), as_raw)))
    )
    return parsed.select(
        *(value.alias(name) for name, value in values.items()),
        *lines.columns,
        "is_object",
        mistyped.alias("mistyped"),
    ).withColumn("unread_text", when(~col("is_object") | (size("mistyped") > 0), line))


def with_layout(lines: DataFrame) -> DataFrame:
    """Keep the lines that are JSON objects, and add a ``layout`` column for ``layout_fields``.

    Lines that differ only in their values usually share a layout, making it a useful grouping key.
    """
    # "true" and true are indistinguishable when parsed as strings. Adding a space after every quote
    # gives each string a leading space without changing whether the JSON is valid.
    padded = replace(col(LINE_COLUMN), lit('"'), lit('" '))
    fields = col("_fields")
    first_chars = transform(map_values(fields), lambda value: left(value, lit(1)))
    return (
        lines.withColumn(
            "_fields", evaluate_once(_parse_json_object(padded, "map<string, string>"))
        )
        .filter(fields.isNotNull())
        .withColumn(
            "layout",
            struct(map_keys(fields).alias("names"), first_chars.alias("starts")),
        )
        .drop("_fields")
    )


def layout_fields(layout: Column) -> Column:
    """Return each top-level ``field_name`` and ``json_type``, keeping the last duplicate name."""
    names = layout["names"]

    def describe_field(name: Column, index: Column) -> Column:
        first_char = layout["starts"][index]
        json_type = (
            when(first_char == " ", "string")
            .when(first_char.isNull(), "null")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .otherwise("number")
        )
        unpadded = replace(substr(name, lit(2)), lit('" '), lit('"'))
        is_last = array_position(reverse(names), name) == size(names) - index
        return when(
            is_last, struct(unpadded.alias("field_name"), json_type.alias("json_type"))
        )

    return array_compact(transform(names, describe_field))


def _parse_json_object(line: Column, data_type: str) -> Column:
    """Parse the line as ``data_type`` if it is exactly one JSON object; otherwise return null.

    Wrapping the line in an array forces the parser past the object, exposing any trailing text.
    The last element is a sentinel with the line's digest, so the line cannot forge it and close
    the array early.
    """
    digest = sha1(line)
    wrapped = concat(lit("["), line, lit(f',{{"{_END_MARKER}":"'), digest, lit('"}]'))

    def unwrap_object(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)[_END_MARKER] == digest), get(items, 0)
        )

    return transform(
        array(from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)),
        unwrap_object,
    )[0]
