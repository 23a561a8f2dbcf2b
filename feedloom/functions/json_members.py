"""Fast field extraction from JSON objects, with the same semantics as `json_values`.

Each cast from VARIANT takes several microseconds, whereas a single streaming parse returns all fields as strings.
This loses the JSON type (5 versus "5"), but for most fields the type can be inferred or doesn't matter. Only objects
with an ambiguous field, or input that the streaming parser can't handle, fall back to VARIANT parsing.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, getitem
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions import json_values
from feedloom.functions.json_values import END_SENTINEL
from feedloom.functions.lambdas import bind_once
from feedloom.functions.text import empty_to_null, split_list

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
# VARIANT rejects values above a size limit, so large inputs always take the VARIANT path for consistent results.
_MAX_BYTES = 2**20

# Matches text that can't come from a non-string JSON type. Numbers that overflow a double are rendered as Infinity.
_STRING_PATTERN = r"""(?![\[{]|(?:-?[0-9][0-9.eE+-]*+|"?-?Infinity"?|true|false)\z)"""
_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,17})\z"
_STRING_ARRAY_PATTERN = r"""\[(?:"[^"\\]*+",?)*+\]\z"""
# Prefixes of JSON strings whose content could match `_STRING_ARRAY_PATTERN`. Plain literals let the regex engine
# skip ahead while searching.
_LIST_LIKE_PREFIXES = [
    re.escape(prefix) for prefix in ('"[]"', '"[\\"', '"[\\u', '"\\u005')
]


class FieldReader(NamedTuple):
    """Converters for a JSON field.

    `from_value` reads the VARIANT value. `from_text` gives the same result from the field's text, provided that the
    text is null or its start matches the `plain` regex.
    """

    from_value: Callable[[Column], Column]
    plain: str
    from_text: Callable[[Column], Column] = lambda text: text


def _list_from_value(value: Column) -> Column:
    array_items = F.transform(json_values.elements(value), json_values.as_text)
    items = F.coalesce(array_items, split_list(json_values.as_string(value)))
    return F.when(
        json_values.null_if_empty(value).isNotNull(), F.struct(items.alias("items"))
    )


def _list_from_text(text: Column) -> Column:
    items = F.when(
        text.startswith("["), F.regexp_extract_all(text, F.lit('"([^"]*)"'), 1)
    ).otherwise(split_list(text))
    return F.when(~text.isin("", "[]"), F.struct(items.alias("items")))


STRING = FieldReader(json_values.as_string, _STRING_PATTERN)
TEXT = FieldReader(json_values.as_text, f"{_INTEGER_PATTERN}|{_STRING_PATTERN}")
NON_EMPTY_TEXT = FieldReader(
    lambda value: json_values.as_text(json_values.null_if_empty(value)),
    _STRING_PATTERN,
    empty_to_null,
)
INTEGER = FieldReader(
    json_values.as_integer, _INTEGER_PATTERN, lambda text: text.try_cast("bigint")
)
IS_PRESENT = FieldReader(json_values.is_present, "", lambda text: text.isNotNull())
# Returns null for an empty value, otherwise a struct whose `items` come from an array or a comma-separated string.
# For other types, `items` is null.
LIST = FieldReader(
    _list_from_value, f"{_STRING_ARRAY_PATTERN}|{_STRING_PATTERN}", _list_from_text
)

# Output field name -> (dotted JSON path, reader).
Fields = Mapping[str, tuple[str, FieldReader]]


def _build_struct_ddl(paths: Iterable[str]) -> str:
    children = {}
    for name, _, subpath in (path.partition(".") for path in paths):
        children.setdefault(name, []).extend([subpath] if subpath else [])
    field_ddls = (
        f"`{name}`: {_build_struct_ddl(subpaths) if subpaths else 'string'}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(field_ddls)}>"


def scan(text: Column, fields: Fields) -> Column:
    """Parse the fields as strings in a single streaming pass.

    As in `json_values.parse_with_sentinel`, a trailing sentinel verifies that the input is exactly one JSON value.
    """
    struct_ddl = _build_struct_ddl(
        [*(path for path, _ in fields.values()), END_SENTINEL]
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{END_SENTINEL}":['), text, F.lit(f',{{"{END_SENTINEL}":""}}]}}')
    )
    return F.from_json(
        wrapped_json,
        f"`{END_SENTINEL}` array<{struct_ddl}>, unread string",
        _STRICT_JSON_OPTIONS,
    )


def _get_member_text(scanned: Column, path: str) -> Column:
    return reduce(getitem, path.split("."), F.get(scanned[END_SENTINEL], 0))


def is_fast_path_eligible(text: Column, scanned: Column, fields: Fields) -> Column:
    """Check whether the text is a single JSON value whose fields can all be read unambiguously from its `scan`."""
    is_scan_valid = (
        scanned["unread"].isNull()
        & F.get(scanned[END_SENTINEL], 1)[END_SENTINEL].isNotNull()
    )
    if any(reader is LIST for _, reader in fields.values()):
        is_scan_valid = reduce(
            and_,
            (~text.rlike(pattern) for pattern in _LIST_LIKE_PREFIXES),
            is_scan_valid,
        )
    field_checks = (
        F.coalesce(
            _get_member_text(scanned, path).rlike(rf"\A(?:{reader.plain})"), F.lit(True)
        )
        for path, reader in fields.values()
        if reader.plain
    )
    return reduce(
        and_, field_checks, is_scan_valid & (F.octet_length(text) <= _MAX_BYTES)
    )


def read(text: Column, scanned: Column, fields: Fields) -> Column:
    """Extract the fields into a struct, given the text's `scan`. Return null unless the text is a single JSON value."""

    def convert_variants(variants: Column) -> Column:
        return F.struct(
            *(
                reader.from_value(variants[name]).alias(name)
                for name, (_, reader) in fields.items()
            )
        )

    def extract_fields(parsed: Column) -> Column:
        variants = (
            F.try_variant_get(parsed, f"$[0].{path}", "variant").alias(name)
            for name, (path, _) in fields.items()
        )
        return F.when(
            json_values.is_single_json_value(parsed),
            bind_once(F.struct(*variants), convert_variants),
        )

    fast_path_cols = (
        reader.from_text(_get_member_text(scanned, path)).alias(name)
        for name, (path, reader) in fields.items()
    )
    variant_fallback = bind_once(json_values.parse_with_sentinel(text), extract_fields)
    return F.when(
        is_fast_path_eligible(text, scanned, fields), F.struct(*fast_path_cols)
    ).otherwise(variant_fallback)
