"""Parse the route from a swap's request JSON.

A route has plans, a plan has sub-routers (its hops, in order) and a sub-router has venue entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    replace,
    rint,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from routelens.functions.strict_json import (
    variant_to_string,
    variant_elements,
    matches_schema,
    is_strict_json,
    parse_strict,
)

# Venue and weight are read as strings because upstream sends them as either strings or numbers.
REQUEST_TYPE = """
    struct<swapInfo: struct<
        routePlans: array<struct<
            subRouters: array<struct<
                dexes: array<struct<dex: string, weight: string>>>>>>>>
"""

_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_route_plans(request: Column | str) -> Column:
    """Parse a request's route plans; null if it has none, isn't strict JSON or has any schema mismatch."""
    parsed = coalesce(
        parse_strict(request, REQUEST_TYPE),
        parse_strict(_deduplicate_json_keys(request), REQUEST_TYPE),
    )
    return parsed["swapInfo"]["routePlans"]


def parse_route_plans_lenient(request: Column | str) -> Column:
    """Like `parse_route_plans`, but accept objects in place of arrays and ignore unexpected scalars."""

    def get_children(parent: Column, path: str) -> Column:
        return variant_elements(try_variant_get(parent, path, "variant"))

    def parse_venue_entry(value: Column) -> Column:
        dex = variant_to_string(try_variant_get(value, "$.dex", "variant"))
        return struct(
            dex.alias("dex"),
            try_variant_get(value, "$.weight", "string").alias("weight"),
        )

    def parse_sub_router(value: Column) -> Column:
        return struct(
            transform(get_children(value, "$.dexes"), parse_venue_entry).alias("dexes")
        )

    def parse_plan(value: Column) -> Column:
        return struct(
            transform(get_children(value, "$.subRouters"), parse_sub_router).alias(
                "subRouters"
            )
        )

    return transform(
        get_children(parse_strict(request, "variant"), "$.swapInfo.routePlans"),
        parse_plan,
    )


def classify_request_error(request: Column | str) -> Column:
    """Classify a parse failure as 'invalid_json' or 'wrong_shape'; null for a valid or null request."""
    return (
        when(isnull(request) | matches_schema(request, REQUEST_TYPE), None)
        .when(~is_strict_json(request), "invalid_json")
        .when(
            ~matches_schema(_deduplicate_json_keys(request), REQUEST_TYPE),
            "wrong_shape",
        )
    )


def clean_venue_name(dex: Column | str) -> Column:
    """Remove double quotes from a venue name, since some producers quote it."""
    return replace(dex, lit('"'), lit(""))


def parse_leg_weight(weight: Column) -> Column:
    """Parse a numeric string as an int, rounding half to even; null if non-numeric or outside the 32-bit range."""
    rounded_weight = when(
        weight.rlike(_NUMBER_PATTERN), rint(weight.cast("double")).try_cast("int")
    )
    return coalesce(weight.try_cast("int"), rounded_weight)


def _deduplicate_json_keys(request: Column | str) -> Column:
    """Keep only the last value of each duplicate JSON key, so overridden values can't fail schema validation.

    This requires a second parse, so it is only applied to requests that failed the first.
    """
    return to_json(parse_strict(request, "variant"))
