"""Strict JSON parsing using Spark's variant type.

``from_json`` coerces numbers to strings, ignores trailing content and lets a type mismatch in one field
affect other fields. These helpers validate the whole document and convert each field independently.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, VariantType

from candlemill import schemas
from candlemill.functions.arrays import let
from candlemill.functions.times import parse_timestamp

# Marker type for a field that is kept as a raw JSON string, regardless of its content.
RAW_JSON = VariantType()


def parse_json_variant(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire string is a single JSON value."""
    # The parser stops after the first value. Wrapping the text in an array with its own hash as a trailing
    # sentinel forces the parser to consume the entire input.
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap_if_valid(values: Column) -> Column:
        return F.when(F.get(values, 1).try_cast("bigint") == sentinel, F.get(values, 0))

    return let(
        F.try_parse_json(wrapped_json).try_cast("array<variant>"), unwrap_if_valid
    )


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of variants, returning null for any other input."""
    return parse_json_variant(text).try_cast("map<string,variant>")


def json_as_string(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_as_type(value: Column, data_type: DataType) -> Column:
    """Convert a JSON value to ``data_type``, returning null on a mismatch. Strings are never coerced to numbers."""
    actual_type = F.schema_of_variant(value)
    if data_type == schemas.TEXT:
        return json_as_string(value)
    if data_type == schemas.TIME:
        return parse_timestamp(json_as_string(value))
    if data_type == schemas.DOUBLE:
        return F.when(
            actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast("double")
        )
    if data_type == schemas.INT:
        return F.when(actual_type == "BIGINT", value.try_cast("int"))
    if data_type == schemas.TEXT_LIST:
        return F.when(
            actual_type.isin("ARRAY<STRING>", "ARRAY<VOID>"),
            value.try_cast("array<string>"),
        )
    if data_type == RAW_JSON:
        return F.when(~F.is_variant_null(value), F.to_json(value))
    raise TypeError(f"JSON members cannot be read as {data_type.simpleString()}")


def to_json_object(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a JSON object, preserving their order and including nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
