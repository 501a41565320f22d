"""Venue usage rollups by hour, day and period.

Every grain has the same measures: `usage_count` counts legs, `total_weight` sums their weights and
`unique_orders` is an exact distinct count of orders. Spark partially aggregates by group and order before
the shuffle, so neither a high-volume venue nor a high-volume order causes partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from routelens.functions.ratios import percentage
from routelens.functions.routes import parse_route_plans
from routelens.functions.text import fingerprint
from routelens.functions.times import (
    ALL_TIME,
    DAY,
    HOUR,
    day_label,
    floor_time,
    parse_block_time,
)
from routelens.operators.legs import explode_plans, lenient_swap_legs, swap_legs
from routelens.plans.columns import with_column_once
from routelens.plans.groups import with_group_total
from routelens.plans.scratch import materialize, materialize_and_count
from routelens.plans.sizing import choose_num_partitions
from routelens.schemas import (
    CHAIN_KEY,
    CHAIN_DAY_KEY,
    MEASURES,
    ORDER_KEY,
    SWAP_DEDUP_KEY,
    VENUE_KEY,
    VENUE_DAY_KEY,
    VENUE_HOUR_KEY,
)

BLOCK_TIME_GRAINS = {"hour": HOUR, "day": DAY}


def usage_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the three measures from legs."""
    return [*additive_aggregates(), expr("count(DISTINCT order_id) AS unique_orders")]


def additive_aggregates() -> list[Column]:
    """Return the aggregate expressions for the two measures that are additive across any grouping of legs."""
    return [
        expr("count(*) AS usage_count"),
        expr("coalesce(sum(weight), 0) AS total_weight"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that sum the three measures over rollup rows. An order counts once per row it appears in."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def aggregate_hourly_usage(legs: DataFrame) -> DataFrame:
    """Aggregate usage by chain, partition date, partition hour and venue."""
    return legs.groupBy(*VENUE_HOUR_KEY).agg(*usage_aggregates())


def aggregate_daily_usage(legs: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate usage by chain, partition date and venue."""
    return legs.groupBy(*VENUE_DAY_KEY).agg(*usage_aggregates(), *extra_measures)


def aggregate_period_usage(legs: DataFrame) -> DataFrame:
    """Aggregate usage by chain and venue. An order spanning several dates counts once, unlike in the stored totals."""
    return legs.groupBy(*VENUE_KEY).agg(*usage_aggregates())


def aggregate_hourly_and_daily_usage(
    df: DataFrame, aggregates: Sequence[Column] | None = None
) -> DataFrame:
    """Aggregate hourly and daily usage in one pass over the legs. Daily rows have a null `hour`.

    Distinct order counts aren't additive across hours, so neither grain can be derived from the other.
    `aggregates` overrides the default measures when the input rows aren't individual legs.
    """
    return df.groupingSets([VENUE_HOUR_KEY, VENUE_DAY_KEY], *VENUE_HOUR_KEY).agg(
        *(aggregates or usage_aggregates())
    )


def with_percentage(usage: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each row's percentage of its group's total `usage_count`, rounded to two decimals."""
    with_total = with_group_total(usage, group_keys, "usage_count")
    return with_total.withColumn(
        "percentage", percentage("usage_count", "group_total")
    ).drop("group_total")


def compute_daily_share(legs: DataFrame) -> DataFrame:
    """Compute daily usage with each venue's share of its chain-day total."""
    return with_percentage(materialize(aggregate_daily_usage(legs)), CHAIN_DAY_KEY)


def period_share(legs: DataFrame) -> DataFrame:
    """Compute usage across all dates with each venue's share of its chain total."""
    return with_percentage(materialize(aggregate_period_usage(legs)), CHAIN_KEY)


def get_swaps_with_block_time(swaps: DataFrame) -> DataFrame:
    """Parse the block time into a `time` column, dropping swaps where it is missing or invalid."""
    return with_column_once(swaps, "time", parse_block_time("block_time")).filter(
        "time IS NOT NULL"
    )


def block_time_usage(
    swaps: DataFrame, grains: Sequence[str] = ("hour", "day")
) -> DataFrame:
    """Aggregate usage by venue and UTC hour or day of the block time, regardless of the swap's source partition."""
    buckets = [
        struct(
            lit(grain).alias("grain"),
            floor_time("time", BLOCK_TIME_GRAINS[grain]).alias("bucket_start"),
        )
        for grain in grains
    ]
    legs = swap_legs(get_swaps_with_block_time(swaps)).select(
        "*", inline(array(*buckets))
    )
    return legs.groupBy("grain", "chain_id", "bucket_start", "dex_name").agg(
        *usage_aggregates()
    )


def aggregate_lenient_daily_usage(swaps: DataFrame) -> DataFrame:
    """Aggregate daily usage including nonstandard routes; `recovered_legs` counts the legs they add."""
    return aggregate_daily_usage(
        lenient_swap_legs(swaps), count_if("recovered").alias("recovered_legs")
    )


def deduplicated_daily_usage(swaps: DataFrame) -> DataFrame:
    """Aggregate daily usage after deduplicating redelivered swaps; `repeat_legs` counts the duplicate legs removed.

    Duplicates are grouped by fingerprint and carry only their parsed route, so raw requests are never shuffled.
    """
    parsed = swaps.select(
        *CHAIN_DAY_KEY,
        "order_id",
        fingerprint(*SWAP_DEDUP_KEY).alias("swap"),
        parse_route_plans("request").alias("plans"),
    )
    deduplicated = parsed.groupBy(*parsed.columns).agg(expr("count(*) - 1 AS repeats"))
    legs = explode_plans(deduplicated, array_compact("plans"))
    return aggregate_daily_usage(legs, F.sum("repeats").alias("repeat_legs"))


def compute_distinct_order_kpis(legs: DataFrame) -> DataFrame:
    """Compare exact distinct order counts with the dashboard's summed counts per chain, by date and overall.

    The dashboard sums each venue's daily distinct orders; `overcount` is the ratio of that sum to the exact count.

    Legs are counted first so the partition count scales with the input. To avoid skew, orders are salted by date and
    venue and pre-aggregated, so even the busiest bot sends at most one row per salt value to each final group.
    """
    leg_keys, leg_count = materialize_and_count(legs.select(*VENUE_DAY_KEY, "order_id"))
    num_partitions = choose_num_partitions(legs.sparkSession, leg_count)
    venue_orders = (
        leg_keys.withColumn(
            "slice", pmod(xxhash64("date", "dex_name"), lit(num_partitions))
        )
        .repartition(num_partitions, *ORDER_KEY, "slice")
        .groupBy(*VENUE_DAY_KEY, "order_id", "slice")
        .agg(count("*").alias("legs"))
    )
    partial_aggregates = (
        venue_orders.withColumn(
            "selection", explode(array(day_label("date"), lit(ALL_TIME)))
        )
        .groupBy(*ORDER_KEY, "slice", "selection")
        .agg(
            expr("sum(legs) AS legs"),
            expr("count(order_id) AS times_counted"),
            # Comparing hashes keeps this a hash aggregation; min/max on a string would force a sort aggregation.
            expr("min(xxhash64(dex_name)) AS lowest_venue"),
            expr("max(xxhash64(dex_name)) AS highest_venue"),
        )
    )
    order_stats = (
        partial_aggregates.repartition(num_partitions, *ORDER_KEY, "selection")
        .groupBy(*ORDER_KEY, "selection")
        .agg(
            expr("sum(legs) AS legs"),
            expr("sum(times_counted) AS times_counted"),
            expr("min(lowest_venue) <> max(highest_venue) AS multi_venue"),
        )
    )
    kpis = order_stats.groupBy("chain_id", "selection").agg(
        expr("sum(legs) AS total_usage"),
        expr("count(order_id) AS true_orders"),
        expr("sum(times_counted) AS summed_orders"),
        expr("count_if(multi_venue AND order_id IS NOT NULL) AS multi_venue_orders"),
    )
    return kpis.withColumn("overcount", try_divide("summed_orders", "true_orders"))
