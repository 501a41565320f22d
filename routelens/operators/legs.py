"""Extraction of legs from raw swaps. A leg is one use of one venue in a swap's route, and the basis of all rollups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
)

from routelens.functions.routes import (
    parse_leg_weight,
    parse_route_plans_lenient,
    parse_route_plans,
    clean_venue_name,
)
from routelens.plans.columns import with_column_once


@dataclass(frozen=True)
class SwapFilter:
    """Filter for swaps that are on a configured chain and trade no excluded token. Matches are exact."""

    chains: Sequence[str]
    excluded_tokens: Sequence[str] = ()

    def chain_is_configured(self) -> Column:
        return col("chain_id").isin(list(self.chains))

    def tokens_are_allowed(self) -> Column:
        return has_no_excluded_tokens(self.excluded_tokens)

    def apply(self, swaps: DataFrame) -> DataFrame:
        """Return the matching swaps with a non-null request. All three predicates are pushed down to the file scan."""
        return swaps.filter(
            self.chain_is_configured()
            & self.tokens_are_allowed()
            & isnotnull("request")
        )


def has_no_excluded_tokens(excluded_tokens: Sequence[str]) -> Column:
    """Build a predicate that is false if either token is excluded, or else null if a null token could be excluded."""
    if not excluded_tokens:
        return lit(True)
    token_literals = [lit(token) for token in excluded_tokens]
    return ~col("input_token").isin(token_literals) & ~col("output_token").isin(
        token_literals
    )


def swap_legs(swaps: DataFrame) -> DataFrame:
    """Explode swaps to one row per leg, keeping their other columns. A venue used twice in a route yields two legs."""
    return explode_plans(swaps, parse_route_plans("request")).drop("request")


def lenient_swap_legs(swaps: DataFrame) -> DataFrame:
    """Return `swap_legs` plus the legs of nonstandard routes, which are flagged as `recovered`.

    The slower lenient parser only runs on requests where the strict parser found no plans.
    """
    parsed = with_column_once(swaps, "plans", parse_route_plans("request")).withColumn(
        "recovered", isnull("plans")
    )
    return explode_plans(
        parsed, coalesce("plans", parse_route_plans_lenient("request"))
    ).drop("request", "plans")


def explode_plans(df: DataFrame, plans: Column | str) -> DataFrame:
    """Explode parsed plans into legs with `dex_name`, `weight` and three 1-based position columns."""
    entries = (
        df.select("*", posexplode(plans).alias("plan_no", "plan"))
        .selectExpr("*", "posexplode(plan.subRouters) AS (sub_router_no, sub_router)")
        .selectExpr("*", "posexplode(sub_router.dexes) AS (entry_no, entry)")
    )
    return entries.filter("entry.dex IS NOT NULL").select(
        *df.columns,
        *(
            expr(f"{position_col} + 1 AS {position_col}")
            for position_col in ("plan_no", "sub_router_no", "entry_no")
        ),
        clean_venue_name("entry.dex").alias("dex_name"),
        parse_leg_weight(col("entry.weight")).alias("weight"),
    )


def with_route(swaps: DataFrame) -> DataFrame:
    """Replace `request` with two array columns describing its legs, keeping one row per swap.

    `route` is an array of plans, each an array of hops, each an array of (dex_name, weight) legs; a hop
    without legs is empty. `venues` lists each leg's venue in document order. Per-swap metrics can be
    computed from these arrays without a swap ID or a shuffle.
    """

    def coalesce_to_empty(array: Column) -> Column:
        return coalesce(array, F.array())

    def build_leg(entry: Column) -> Column:
        return struct(
            clean_venue_name(entry["dex"]).alias("dex_name"),
            parse_leg_weight(entry["weight"]).alias("weight"),
        )

    def build_hop(sub_router: Column) -> Column:
        return coalesce_to_empty(
            transform(
                F.filter(sub_router["dexes"], lambda entry: isnotnull(entry["dex"])),
                build_leg,
            )
        )

    route = transform(
        parse_route_plans("request"),
        lambda plan: coalesce_to_empty(transform(plan["subRouters"], build_hop)),
    )
    routed = with_column_once(swaps, "route", coalesce_to_empty(route)).drop("request")
    return routed.withColumn("venues", expr("flatten(flatten(route)).dex_name"))


def get_routed_swaps(swaps: DataFrame) -> DataFrame:
    """Apply `with_route` and keep only swaps with at least one leg."""
    return with_route(swaps).filter("size(venues) > 0")
