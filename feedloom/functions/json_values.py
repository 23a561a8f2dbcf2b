"""Typed access to schemaless JSON payloads.

Payloads are parsed into VARIANT, which preserves the JSON type of every value. A fixed schema
would not distinguish the number 5 from the string "5", and validation depends on that distinction.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import strip

# Randomly generated so that a payload can't spoof it.
END_SENTINEL = uuid.uuid4().hex


def parse_with_sentinel(text: Column) -> Column:
    """Parse the text as the first element of a VARIANT array, followed by a sentinel.

    Spark's parser ignores content after the first value. With this wrapping, trailing content either makes the array
    invalid or shifts the sentinel out of the second position.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_SENTINEL}"]')))


def is_single_json_value(parsed: Column) -> Column:
    """Check whether a `parse_with_sentinel` result came from exactly one JSON value."""
    return F.try_variant_get(parsed, "$[1]", "string") == END_SENTINEL


def with_parsed_json(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Parse the text into the VARIANT column `col_name`, which is null unless the text is exactly one JSON value."""
    value = F.when(
        is_single_json_value(F.col(col_name)),
        F.try_variant_get(col_name, "$[0]", "variant"),
    )
    # Use two projections, because a single expression would parse the text once per array element.
    return df.withColumn(col_name, parse_with_sentinel(text)).withColumn(
        col_name, value
    )


def looks_like_object(text: Column) -> Column:
    """Check whether the text is a JSON object, assuming it is valid JSON. Much cheaper than parsing it."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def member(value: Column, path: str) -> Column:
    """Return the field at a dotted path, or null if the field is missing or a parent is not an object."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or null for a missing value."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.isNotNull(), "number")
    )


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_present(value: Column) -> Column:
    """Check whether the value is neither missing nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize other values as JSON. Nulls are preserved."""
    # VARIANT renders 5.0 as 5, which would collide with another item's id.
    needs_decimal_suffix = (
        F.schema_of_variant(value).endswith(",0)")
        & value.try_cast("bigint").isNotNull()
    )
    return F.concat(
        value.try_cast("string"), F.when(needs_decimal_suffix, ".0").otherwise("")
    )


def as_string(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other type."""
    return F.when(is_string(value), value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a number (truncated), boolean or integer string (trimmed) to bigint. Return null for anything else."""
    digits = F.regexp_extract(strip(value.try_cast("string")), r"\A[+-]?[0-9]+\z", 0)
    return F.when(is_string(value), digits.try_cast("bigint")).otherwise(
        value.try_cast("bigint")
    )


def as_id(value: Column) -> Column:
    """Return a 64-bit JSON integer as a bigint, or null for strings, decimals and all other types."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def null_if_empty(value: Column) -> Column:
    """Return the value, or null if it is missing, null, false, zero, '', [] or {}."""
    text = value.try_cast("string")
    is_empty = F.when(is_string(value), text == "").otherwise(
        text.isin("false", "0", "0.0", "-0.0", "[]", "{}")
    )
    return F.when(~is_empty, value)
