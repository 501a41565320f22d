"""Dashboard KPIs and chart series, computed from the stored rollups for all chains at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    format_number,
    lit,
    map_from_entries,
    row_number,
    struct,
    trunc,
    try_element_at,
    upper,
    xxhash64,
)

from routelens.functions.ratios import unrounded_percentage
from routelens.functions.times import ALL_TIME, day_label, hour_label
from routelens.plans.columns import union_by_name
from routelens.plans.groups import (
    skew_join_aggregate,
    most_common,
    top_n_per_group,
    with_group_total,
)
from routelens.plans.sizing import choose_num_partitions
from routelens.schemas import CHAIN_KEY, CHAIN_DAY_KEY, MEASURES, VENUE_KEY

TOP_VENUES = 15
LATEST_ROWS = 10
KPIS = ("total_usage", "unique_orders", "active_dexes")


def usage_sort_keys() -> list[Column | str]:
    """Return the sort keys for all venue rankings: usage descending, with ties broken by name."""
    return [desc("usage_count"), "dex_name"]


def sort_for_report(rollup: DataFrame) -> DataFrame:
    """Sort a rollup by chain, then by any time keys present, then by usage."""
    return rollup.orderBy(
        *(key for key in ("chain_id", "date", "hour") if key in rollup.columns),
        *usage_sort_keys(),
    )


def filter_rollup(
    rollup: DataFrame, chains: Sequence[str] | None = None, date: dt.date | None = None
) -> DataFrame:
    """Filter a rollup by chain and date; None disables a filter. Totals have no date column and ignore `date`."""
    if chains is not None:
        rollup = rollup.filter(col("chain_id").isin(list(chains)))
    if date is not None and "date" in rollup.columns:
        rollup = rollup.filter(col("date") == date)
    return rollup


def union_rollups(hourly: DataFrame, daily: DataFrame, totals: DataFrame) -> DataFrame:
    """Union the three rollups, labeling each row with its `bucket`. Missing columns are filled with null."""
    labeled_rollups = [
        hourly.withColumn("bucket", hour_label("date", "hour")),
        daily.withColumn("bucket", day_label("date")),
        totals.withColumn("bucket", lit(ALL_TIME)),
    ]
    return union_by_name(labeled_rollups)


def dashboard_slice(
    hourly: DataFrame,
    daily: DataFrame,
    totals: DataFrame,
    chain: str,
    date: dt.date | None = None,
) -> DataFrame:
    """Return the stored rows of all three grains for one chain, optionally filtered to one date."""
    filtered_rollups = (
        filter_rollup(rollup, [chain], date) for rollup in (hourly, daily, totals)
    )
    return union_rollups(*filtered_rollups).select(
        "chain_id", "bucket", "dex_name", *MEASURES
    )


def kpi_all_time(totals: DataFrame) -> DataFrame:
    """Aggregate usage, orders and active venues per chain. An order counts once for each venue it used."""
    return totals.groupBy(*CHAIN_KEY).agg(*_kpi_aggregations())


def kpi_by_date(daily: DataFrame) -> DataFrame:
    """Aggregate usage, orders and active venues per chain-day. An order counts once for each venue it used."""
    return daily.groupBy(*CHAIN_DAY_KEY).agg(*_kpi_aggregations())


def headlines(daily: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the three KPIs and the top venue per chain, for each date and for the 'all' selection."""
    by_date = daily.select(*VENUE_KEY, *MEASURES, day_label("date").alias("selection"))
    all_time = totals.select(*VENUE_KEY, *MEASURES, lit(ALL_TIME).alias("selection"))
    top_venue_aggs = [
        most_common("dex_name", "usage_count").alias("top_dex"),
        F.max("usage_count").alias("top_usage"),
    ]
    return (
        by_date.unionByName(all_time)
        .groupBy("chain_id", "selection")
        .agg(*_kpi_aggregations(), *top_venue_aggs)
    )


def daily_series(daily: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Return zero-filled usage for every combination of a chain's dates and venues in the selection."""
    return _zero_fill_grid(
        filter_rollup(daily, date=date), "date", trunc("date", "month"), CHAIN_KEY
    ).drop("period")


def daily_grid(daily: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Return `daily_series` with each row's unrounded percentage of the chain-day total as `share`."""
    day_totals = (
        filter_rollup(daily, date=date)
        .groupBy(*CHAIN_DAY_KEY)
        .agg(F.sum("usage_count").alias("day_total"))
    )
    series = skew_join_aggregate(daily_series(daily, date), day_totals, CHAIN_DAY_KEY)
    return series.withColumn(
        "share", unrounded_percentage("usage_count", "day_total")
    ).drop("day_total")


def daily_share_series(daily: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Return `daily_series` as unrounded percentages of the chain-day total."""
    return daily_grid(daily, date).drop("usage_count")


def hourly_series(hourly: DataFrame, date: dt.date | None = None) -> DataFrame:
    """Return zero-filled usage for every combination of a chain's hours and venues in the selection."""
    return _zero_fill_hours(filter_rollup(hourly, date=date), CHAIN_KEY).drop("date")


def hourly_series_by_date(hourly: DataFrame) -> DataFrame:
    """Compute `hourly_series` separately for each `date`, zero-filling only the venues active on that date."""
    return _zero_fill_hours(hourly, ("chain_id", "period"))


def estimate_grid_size(
    rollup: DataFrame, scope: Sequence[str], bucket_cols: Sequence[str]
) -> int:
    """Estimate the total row count from cross joining time buckets and venues within each `scope`."""
    cell_count = approx_count_distinct("dex_name") * approx_count_distinct(
        xxhash64(*bucket_cols)
    )
    return (
        rollup.groupBy(*scope)
        .agg(cell_count.alias("cells"))
        .agg(F.sum("cells"))
        .first()[0]
        or 0
    )


def usage_distribution(totals: DataFrame) -> DataFrame:
    """Return each venue's all-time usage and its unrounded percentage of the chain total."""
    with_total = with_group_total(totals, CHAIN_KEY, "usage_count")
    return with_total.select(
        *VENUE_KEY,
        "usage_count",
        unrounded_percentage("usage_count", "group_total").alias("share"),
    )


def top_venues(totals: DataFrame, limit: int = TOP_VENUES) -> DataFrame:
    """Return each chain's top venues by all-time usage, with display labels."""
    return top_n_per_group(totals, CHAIN_KEY, usage_sort_keys(), limit).select(
        "chain_id",
        "rank",
        "dex_name",
        "usage_count",
        upper("chain_id").alias("chain_label"),
        format_number("usage_count", 0).alias("usage_label"),
    )


def selector_options(daily: DataFrame) -> DataFrame:
    """Return the distinct dates and chains in the daily rollup, numbered in ascending order within each `kind`."""
    chain_days = (
        daily.select(*CHAIN_DAY_KEY)
        .distinct()
        .select(col("chain_id").alias("chain"), day_label("date").alias("date"))
    )
    options = chain_days.unpivot([], ["chain", "date"], "kind", "value").distinct()
    return options.withColumn(
        "position", row_number().over(Window.partitionBy("kind").orderBy("value"))
    )


def latest_daily_rows(daily: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return each chain's most recent daily rows."""
    latest = top_n_per_group(
        daily, CHAIN_KEY, [desc("date"), "dex_name"], limit, "position"
    )
    return latest.select(
        "chain_id", "position", "date", "dex_name", *MEASURES, "created_at"
    )


def _kpi_aggregations() -> list[Column]:
    """Build the KPI aggregates. Rollups have one row per venue and bucket, so the row count is the venue count."""
    aggregates = (F.sum("usage_count"), F.sum("unique_orders"), count("*"))
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, KPIS, strict=True)
    ]


def _zero_fill_hours(hourly: DataFrame, scope: Sequence[str]) -> DataFrame:
    grid = _zero_fill_grid(hourly, "hour", col("date"), scope).withColumnRenamed(
        "period", "date"
    )
    return grid.select(
        *CHAIN_DAY_KEY,
        hour_label("date", "hour").alias("bucket"),
        "dex_name",
        "usage_count",
    )


def _zero_fill_grid(
    rollup: DataFrame, bucket_col: str, period: Column, scope: Sequence[str]
) -> DataFrame:
    """Return a row for every time bucket and venue within each `scope`, filling missing usage with 0.

    The grid is built as one row per venue and `period`, each holding at most a few dozen buckets. These rows are
    repartitioned before the explode, based on the estimated output size, since their own size is a poor guide.
    """
    usage_df = rollup.withColumn("period", period)
    num_partitions = choose_num_partitions(
        rollup.sparkSession, estimate_grid_size(usage_df, scope, ["period", bucket_col])
    )
    period_buckets = usage_df.groupBy("chain_id", "period").agg(
        collect_set(bucket_col).alias("calendar")
    )
    usage_by_bucket = map_from_entries(collect_list(struct(bucket_col, "usage_count")))
    usage_maps = (
        usage_df.repartition(num_partitions, *VENUE_KEY, "period")
        .groupBy(*VENUE_KEY, "period")
        .agg(usage_by_bucket.alias("cells"))
    )
    nested_grid = skew_join_aggregate(
        usage_df.select(*scope, "dex_name").distinct(), period_buckets, scope
    )
    nested_grid = nested_grid.repartition(num_partitions, *VENUE_KEY, "period").join(
        usage_maps, [*VENUE_KEY, "period"], "left"
    )
    filled_usage = coalesce(try_element_at("cells", col(bucket_col)), lit(0)).alias(
        "usage_count"
    )
    return nested_grid.withColumn(bucket_col, explode("calendar")).select(
        "chain_id", "period", bucket_col, "dex_name", filled_usage
    )
