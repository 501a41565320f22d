"""Strict JSON parsing without partial results.

By default, `from_json` accepts single quotes and NaN, ignores trailing content after the first value and
returns partial results on a schema mismatch. This module wraps the input in a small envelope, so a single
parse also verifies that it is exactly one value and that it fully matches the schema.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    map_values,
    schema_of_variant,
    size,
    try_element_at,
    try_variant_get,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# The envelope's two keys are random and can't be forged, so input that escapes the first key's value is detected.
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)


def parse_strict(text: Column | str, data_type: str) -> Column:
    """Parse `text` as `data_type`; null unless it is strict JSON that fully matches the schema."""
    return map_values(get(_parse_valid_envelopes(text, data_type), 0)["members"])[0][0]


def matches_schema(text: Column | str, data_type: str) -> Column:
    """Check whether `text` is strict JSON matching `data_type`. Nulls and missing fields match any type."""
    return size(_parse_valid_envelopes(text, data_type)) == 1


def is_strict_json(text: Column | str) -> Column:
    """Check whether `text` is exactly one JSON value. Relies on Spark reading any JSON type as a string."""
    return matches_schema(text, "string")


def variant_members(value: Column | str) -> Column:
    """Return the fields of a variant object as a map; null for any other type."""
    return try_variant_get(value, "$", "map<string, variant>")


def variant_elements(value: Column) -> Column:
    """Return the elements of a variant array or the field values of a variant object; null for a scalar."""
    return coalesce(
        try_variant_get(value, "$", "array<variant>"),
        map_values(variant_members(value)),
    )


def variant_to_string(value: Column) -> Column:
    """Convert a variant to a string as `parse_strict` would. Unlike a plain cast, this distinguishes 7.0 from 7."""
    # Integers only parse as decimals beyond 64 bits, so a lower-precision decimal had a fractional part.
    has_fraction = schema_of_variant(value).rlike(
        r"^DECIMAL\((\d|1[0-8]|\d+(?=,[1-9])),"
    )
    return when(has_fraction, value.try_cast("double").cast("string")).otherwise(
        value.try_cast("string")
    )


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'.

    Objects and arrays are detected with casts that skip their contents, which schema inference would traverse.
    """
    scalar_type_map = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    scalar_type = try_element_at(
        scalar_type_map, coalesce(schema_of_variant(value), lit("VOID"))
    )
    return (
        when(isnotnull(try_variant_get(value, "$", "struct<>")), "object")
        .when(isnotnull(try_variant_get(value, "$", "array<struct<>>")), "array")
        .otherwise(coalesce(scalar_type, lit("number")))
    )


def _parse_valid_envelopes(text: Column | str, data_type: str) -> Column:
    """Return the parsed envelope in an array, empty if invalid. Filtering an array evaluates the parse only once."""
    envelope = from_json(
        concat(
            lit(f'{{"members":{{"{_OPENING}":['), text, lit(f'],"{_CLOSING}":[]}}}}')
        ),
        f"members map<string, array<{data_type}>>, rejected string",
        _OPTIONS,
    )
    is_valid = expr(
        f"""parsed -> parsed.rejected IS NULL AND map_keys(parsed.members) = array('{_OPENING}', '{_CLOSING}')
            AND size(get(map_values(parsed.members), 0)) = 1"""
    )
    return call_function("filter", array(envelope), is_valid)
