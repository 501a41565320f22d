"""Route analytics: route shapes, venue co-occurrence and order rerouting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    size,
    struct,
    transform,
)

from routelens.functions.ratios import percentage, unrounded_percentage
from routelens.functions.times import MINUTE, floor_time
from routelens.operators.dashboard import usage_sort_keys
from routelens.operators.legs import get_routed_swaps, swap_legs, with_route
from routelens.operators.rollups import get_swaps_with_block_time
from routelens.plans.groups import (
    skew_join_aggregate,
    top_n_per_group,
    with_group_total,
)
from routelens.plans.scratch import materialize
from routelens.schemas import (
    CHAIN_KEY,
    CHAIN_DAY_KEY,
    ORDER_KEY,
    TOKEN_PAIR_KEY,
    VENUE_KEY,
    VENUE_DAY_KEY,
)

TOP_VENUES_PER_PAIR = 3

# Attempts are compared within time buckets of this size, to spread a high-volume bot order across many tasks.
_TIME_BUCKET_SECONDS = 10 * MINUTE


def profile_route_shapes(swaps: DataFrame) -> DataFrame:
    """Count swaps per chain by route shape: number of plans, maximum hop depth, legs and distinct venues."""
    shapes = (
        get_routed_swaps(swaps)
        .withColumn(
            "hops",
            expr("transform(route, plan -> size(filter(plan, hop -> size(hop) > 0)))"),
        )
        .selectExpr(
            "chain_id",
            "size(array_remove(hops, 0)) AS plans",
            "array_max(hops) AS depth",
            "size(venues) AS legs",
            "size(array_distinct(venues)) AS venues",
        )
    )
    shape_counts = materialize(
        shapes.groupBy(*shapes.columns).agg(count("*").alias("swap_count"))
    )
    with_total = with_group_total(shape_counts, CHAIN_KEY, "swap_count")
    return with_total.select(
        *shape_counts.columns,
        unrounded_percentage("swap_count", "group_total").alias("share"),
    )


def compute_routed_share(swaps: DataFrame) -> DataFrame:
    """Compute each venue's daily share, counting every swap once regardless of its number of legs.

    A swap is split evenly across its hops, and a hop across its legs by weight, so a zero-weight leg gets no share.
    A hop with a null or negative weight, or with all-zero weights, is split evenly across its distinct venues.
    """
    legs = (
        with_route(swaps)
        .selectExpr(
            *CHAIN_DAY_KEY, "filter(flatten(route), hop -> size(hop) > 0) AS hops"
        )
        .selectExpr(*CHAIN_DAY_KEY, "size(hops) AS hop_count", "explode(hops) AS hop")
        .selectExpr(
            "*",
            "aggregate(hop, 0L, (sum, leg) -> sum + if(leg.weight >= 0, leg.weight, NULL)) AS hop_weight",
            "transform(array_distinct(hop.dex_name), name -> named_struct('dex_name', name, 'weight', 1)) AS venues",
        )
        .selectExpr("*", "inline(if(hop_weight > 0, hop, venues))")
    )
    swap_fraction = expr(
        "weight / if(hop_weight > 0, hop_weight, size(venues)) / hop_count"
    )
    routed = materialize(
        legs.groupBy(*VENUE_DAY_KEY).agg(F.sum(swap_fraction).alias("routed_swaps"))
    )
    with_total = with_group_total(routed, CHAIN_DAY_KEY, "routed_swaps")
    return with_total.select(
        *routed.columns,
        unrounded_percentage("routed_swaps", "group_total").alias("share"),
    )


def get_top_venues_per_token_pair(
    legs: DataFrame, limit: int = TOP_VENUES_PER_PAIR
) -> DataFrame:
    """Return the top `limit` venues by leg count for each directed token pair."""
    usage = materialize(
        legs.dropna(subset=list(TOKEN_PAIR_KEY))
        .groupBy(*TOKEN_PAIR_KEY, "dex_name")
        .agg(count("*").alias("usage_count"))
    )
    pair_totals = usage.groupBy(*TOKEN_PAIR_KEY).agg(
        F.sum("usage_count").alias("pair_usage")
    )
    top_venues = top_n_per_group(usage, TOKEN_PAIR_KEY, usage_sort_keys(), limit).join(
        pair_totals, list(TOKEN_PAIR_KEY)
    )
    pair_share = percentage("usage_count", "pair_usage").alias("percentage")
    return top_venues.select(
        *TOKEN_PAIR_KEY, "rank", "dex_name", "usage_count", "pair_usage", pair_share
    )


def venue_baskets(swaps: DataFrame) -> DataFrame:
    """Count `swaps` per chain and basket, the sorted set of `venues` that a route uses."""
    baskets = get_routed_swaps(swaps).selectExpr(
        "chain_id", "sort_array(array_distinct(venues)) AS venues"
    )
    return baskets.groupBy("chain_id", "venues").agg(count("*").alias("swaps"))


def compute_venue_cooccurrence(swaps: DataFrame) -> DataFrame:
    """Return the venue pairs that co-occur in a swap, with their `lift` relative to independent use.

    Pairs are generated only within a route's venue set, and only once per distinct set.
    """
    baskets = materialize(venue_baskets(swaps))
    basket_items = baskets.selectExpr("*", "posexplode(venues) AS (place, dex_name)")
    pairs = (
        basket_items.selectExpr(
            "chain_id",
            "swaps",
            "dex_name AS dex_a",
            "explode(slice(venues, place + 2, size(venues))) AS dex_b",
        )
        .groupBy("chain_id", "dex_a", "dex_b")
        .agg(F.sum("swaps").alias("swaps_both"))
    )
    venue_totals = basket_items.groupBy(*VENUE_KEY).agg(F.sum("swaps"))
    pairs = skew_join_aggregate(
        pairs, venue_totals.toDF("chain_id", "dex_a", "swaps_a"), ["chain_id", "dex_a"]
    )
    pairs = skew_join_aggregate(
        pairs, venue_totals.toDF("chain_id", "dex_b", "swaps_b"), ["chain_id", "dex_b"]
    )
    pairs = skew_join_aggregate(
        pairs,
        baskets.groupBy(*CHAIN_KEY).agg(F.sum("swaps").alias("chain_swaps")),
        CHAIN_KEY,
    )
    lift = expr("(swaps_both / swaps_a) * (chain_swaps / swaps_b) AS lift")
    return pairs.select(
        "chain_id", "dex_a", "dex_b", "swaps_both", "swaps_a", "swaps_b", lift
    )


def hop_transitions(swaps: DataFrame) -> DataFrame:
    """Count transitions from a leg on `from_dex` to a leg on `to_dex` in the next hop of the same plan.

    Each hop's legs are pre-aggregated by venue, so the number of pairs grows with venues rather than legs.
    """

    def count_legs_by_venue(hop: Column) -> Column:
        names = hop["dex_name"]
        return transform(
            array_distinct(names),
            lambda name: struct(name, size(names) - size(array_remove(names, name))),
        )

    return (
        with_route(swaps)
        .selectExpr("chain_id", "explode(route) AS plan")
        .filter("size(plan) > 1")
        .withColumn("plan", transform("plan", count_legs_by_venue))
        .selectExpr(
            "chain_id",
            "inline(arrays_zip(plan, slice(plan, 2, size(plan)))) AS (hop, next_hop)",
        )
        .selectExpr("chain_id", "next_hop", "inline(hop) AS (from_dex, from_legs)")
        .selectExpr(
            "chain_id", "from_dex", "from_legs", "inline(next_hop) AS (to_dex, to_legs)"
        )
        .groupBy("chain_id", "from_dex", "to_dex")
        .agg(expr("sum(bigint(from_legs) * to_legs) AS transitions"))
    )


def compute_transition_probabilities(swaps: DataFrame) -> DataFrame:
    """Return `hop_transitions` with the conditional `probability` of `to_dex` given `from_dex`."""
    transitions = materialize(hop_transitions(swaps))
    with_total = with_group_total(transitions, ["chain_id", "from_dex"], "transitions")
    return with_total.selectExpr(
        *transitions.columns, "transitions / group_total AS probability"
    )


def count_order_reroutes(swaps: DataFrame) -> DataFrame:
    """Count venue set changes between consecutive attempts, for orders routed at multiple block times.

    Attempts are first compared within short time buckets. A second window over each order's bucket
    aggregates then counts the changes at bucket boundaries.
    """
    legs = swap_legs(get_swaps_with_block_time(swaps.filter("order_id IS NOT NULL")))
    attempts = materialize(
        legs.groupBy(*ORDER_KEY, "time").agg(
            expr("sort_array(collect_set(dex_name)) AS venues")
        )
    )

    bucket_window = Window.partitionBy(*ORDER_KEY, "stretch").orderBy("time")
    buckets = (
        attempts.withColumn("stretch", floor_time("time", _TIME_BUCKET_SECONDS))
        .withColumn("changed", col("venues") != lag("venues").over(bucket_window))
        .groupBy(*ORDER_KEY, "stretch")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(changed) AS reroutes"),
            expr("min(struct(time, venues)) AS opening"),
            expr("max(struct(time, venues)) AS closing"),
        )
    )
    order_window = Window.partitionBy(*ORDER_KEY).orderBy("stretch")
    orders = (
        buckets.withColumn(
            "changed", col("opening.venues") != lag("closing.venues").over(order_window)
        )
        .groupBy(*ORDER_KEY)
        .agg(
            expr("sum(attempts) AS attempts"),
            expr("sum(reroutes) + count_if(changed) AS reroutes"),
            expr("min(opening.time) AS first_time"),
            expr("max(closing.time) AS last_time"),
        )
        .filter("attempts > 1")
    )
    venue_counts = (
        attempts.select(*ORDER_KEY, explode("venues").alias("dex_name"))
        .groupBy(*ORDER_KEY)
        .agg(count_distinct("dex_name").alias("venues"))
    )
    order_stats = orders.join(venue_counts, list(ORDER_KEY))
    return order_stats.select(
        *ORDER_KEY, "attempts", "reroutes", "venues", "first_time", "last_time"
    )
