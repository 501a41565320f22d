"""Approximate aggregations using bounded-size sketches. Each task sketches its own rows; only sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    theta_sketch_agg,
)

from routelens.functions.times import ALL_TIME, day_label, seconds_between, week_start
from routelens.operators.dashboard import TOP_VENUES, usage_sort_keys
from routelens.operators.rollups import get_swaps_with_block_time
from routelens.plans.groups import top_n_per_group
from routelens.schemas import (
    CHAIN_KEY,
    CHAIN_DAY_KEY,
    TOKEN_PAIR_KEY,
    VENUE_KEY,
    VENUE_DAY_KEY,
)

# Order sketches keep 2^14 buckets or samples, for a standard error of about 0.8%.
ORDER_SKETCH_BITS = 14

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_MIN_SHARE = 0.01


def build_daily_order_sketches(legs: DataFrame) -> DataFrame:
    """Return the leg count and a HyperLogLog sketch of `orders` (at most 16 KB) per venue-day."""
    return legs.groupBy(*VENUE_DAY_KEY).agg(
        count("*").alias("usage_count"),
        hll_sketch_agg(_order_hash(), ORDER_SKETCH_BITS).alias("orders"),
    )


def estimate_orders_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and all-time distinct orders per venue by merging the daily sketches."""
    periods = sketches.withColumn(
        "period", explode(array(day_label(week_start("date")), lit(ALL_TIME)))
    )
    return periods.groupBy(*VENUE_KEY, "period").agg(
        F.sum("usage_count").alias("usage_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
    )


def estimate_venue_order_overlap(legs: DataFrame, top_n: int = TOP_VENUES) -> DataFrame:
    """Estimate order union and intersection sizes for each pair of a chain's `top_n` venues, using theta sketches."""
    venue_sketches = legs.groupBy(*VENUE_KEY).agg(
        count("*").alias("usage_count"),
        theta_sketch_agg(_order_hash(), ORDER_SKETCH_BITS).alias("orders"),
    )
    pairs = (
        top_n_per_group(venue_sketches, CHAIN_KEY, usage_sort_keys(), top_n)
        .groupBy(*CHAIN_KEY)
        .agg(expr("sort_array(collect_list(struct(dex_name, orders))) AS leaders"))
        .selectExpr("*", "posexplode(leaders) AS (place, a)")
        .selectExpr(
            "chain_id", "a", "explode(slice(leaders, place + 2, size(leaders))) AS b"
        )
    )
    return pairs.selectExpr(
        "chain_id",
        "a.dex_name AS dex_a",
        "b.dex_name AS dex_b",
        f"theta_sketch_estimate(theta_union(a.orders, b.orders, {ORDER_SKETCH_BITS})) AS approx_either",
        "least(theta_sketch_estimate(theta_intersection(a.orders, b.orders)), approx_either) AS approx_both",
    )


def estimate_delay_quantiles(swaps: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the maximum and approximate quantiles of the seconds from block time to file arrival, per chain-day."""
    delays = (
        get_swaps_with_block_time(swaps)
        .join(listing, "file_id")
        .withColumn("delay", seconds_between("time", "modified_at"))
    )
    summary = delays.groupBy(*CHAIN_DAY_KEY).agg(
        count("*").alias("swap_count"),
        F.max("delay").alias("max_delay"),
        percentile_approx(
            "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: get("quantiles", index) for index, name in enumerate(DELAY_QUANTILES)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")


def find_heavy_hitter_pairs(
    swaps: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return all token pairs with at least `min_share` of their chain's swaps, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. It is sized to keep
    the error under `min_share` / 8, and the threshold is midway between `min_share` / 2 and `min_share`.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(28 / min_share)
    pairs = swaps.dropna(subset=list(TOKEN_PAIR_KEY)).selectExpr(
        "chain_id",
        "concat(length(input_token), ':', input_token, output_token) AS pair",
    )
    top_pairs = pairs.groupBy(*CHAIN_KEY).agg(
        count("*").alias("chain_swaps"),
        expr(f"approx_top_k(pair, {num_candidates}, {num_counters}) AS leaders"),
    )
    return (
        top_pairs.selectExpr(
            "chain_id", "chain_swaps", "inline(leaders) AS (pair, approx_swaps)"
        )
        .filter(col("approx_swaps") >= col("chain_swaps") * threshold)
        .selectExpr(
            "*", "split(pair, ':', 2) AS parts", "int(parts[0]) AS input_length"
        )
        .selectExpr(
            "chain_id",
            "left(parts[1], input_length) AS input_token",
            "substring(parts[1], input_length + 1) AS output_token",
            "approx_swaps",
            "chain_swaps",
        )
    )


def _order_hash() -> Column:
    """Hash non-null order IDs, because sketches ignore the empty string even though it is a valid ID."""
    return expr("if(order_id IS NULL, NULL, xxhash64(order_id))")
