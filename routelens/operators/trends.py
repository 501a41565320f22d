"""Venue usage trends computed from the stored rollups.

Ordered windows in this module span one venue's days or one chain's calendar, never all of a chain's venues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lag,
    row_number,
    unix_date,
    when,
)

from routelens.functions.ratios import unrounded_percentage
from routelens.functions.times import week_start
from routelens.operators.dashboard import TOP_VENUES, usage_sort_keys, filter_rollup
from routelens.plans.groups import get_loaded_days, most_common, with_row_number
from routelens.schemas import (
    CHAIN_KEY,
    CHAIN_DAY_KEY,
    VENUE_KEY,
    VENUE_DAY_KEY,
    VENUE_HOUR_KEY,
)

TREND_DAYS = (7, 30)

SPIKE_HISTORY_DAYS = 7
SPIKE_FACTOR = 5
SPIKE_MIN_USAGE = 20


def compute_rolling_share(
    daily_df: DataFrame, window_days: Sequence[int] = TREND_DAYS
) -> DataFrame:
    """Compute each venue-day's rolling usage and share over each trailing window of calendar days."""

    def build_rolling_sums(group_cols: Sequence[str], prefix: str) -> list[Column]:
        usage_sum = F.sum("usage_count")
        window = Window.partitionBy(*group_cols).orderBy("day")
        return [
            usage_sum.over(window.rangeBetween(1 - days, 0)).alias(f"{prefix}_{days}d")
            for days in window_days
        ]

    dated_df = daily_df.withColumn("day", unix_date("date"))
    venue_rolling_df = dated_df.select(
        *VENUE_DAY_KEY, *build_rolling_sums(VENUE_KEY, "usage")
    )
    chain_usage_df = dated_df.groupBy(*CHAIN_DAY_KEY, "day").agg(
        F.sum("usage_count").alias("usage_count")
    )
    chain_rolling_df = chain_usage_df.select(
        *CHAIN_DAY_KEY, *build_rolling_sums(CHAIN_KEY, "chain")
    )
    share_cols = [
        unrounded_percentage(f"usage_{days}d", f"chain_{days}d").alias(f"share_{days}d")
        for days in window_days
    ]
    return venue_rolling_df.join(chain_rolling_df, list(CHAIN_DAY_KEY)).select(
        *venue_rolling_df.columns, *share_cols
    )


def rank_venues(usage_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a `rank` column that ranks venues by usage within each group."""
    return with_row_number(usage_df, group_cols, usage_sort_keys(), "rank").withColumn(
        "rank", col("rank").cast("int")
    )


def compute_weekly_rank_changes(
    daily_df: DataFrame, top: int = TOP_VENUES
) -> DataFrame:
    """Compare each venue's usage and rank week over week, and flag venues that entered the top ranks."""
    week_key = ["chain_id", "week_start"]
    by_week = daily_df.withColumn("week_start", week_start("date")).groupBy(
        *week_key, "dex_name"
    )
    ranked_df = rank_venues(
        by_week.agg(F.sum("usage_count").alias("usage_count")), week_key
    )
    previous_week_df = ranked_df.selectExpr(
        *VENUE_KEY,
        "date_add(week_start, 7) AS week_start",
        "usage_count AS previous_usage",
        "rank AS previous_rank",
    )
    return ranked_df.join(previous_week_df, [*week_key, "dex_name"], "left").selectExpr(
        "*",
        "previous_rank - rank AS rank_gain",
        f"rank <= {top:d} AND coalesce(previous_rank > {top:d}, true) AS entered_top",
    )


def compute_venue_concentration(daily_df: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-3 share and number of venues covering 90% of usage per chain-day.

    Venues with equal usage are interchangeable here, so the cumulative sums run over a histogram of usage
    values. A day with n legs has at most sqrt(2n) distinct values, regardless of the number of venues.
    """
    histogram_df = (
        daily_df.filter("usage_count > 0")
        .groupBy(*CHAIN_DAY_KEY, "usage_count")
        .agg(count("*").alias("venues"))
    )
    day_window = Window.partitionBy(*CHAIN_DAY_KEY)
    higher_usage_window = day_window.orderBy(desc("usage_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bin_usage = expr("usage_count * venues")
    cumulative_df = histogram_df.withColumns(
        {
            "day_usage": F.sum(bin_usage).over(day_window),
            "usage_above": F.sum(bin_usage).over(higher_usage_window),
            "venues_above": F.sum("venues").over(higher_usage_window),
        }
    )
    cutoffs_df = cumulative_df.fillna(0).selectExpr(
        "*",
        "usage_count / day_usage * 100 AS share",
        "3 - venues_above AS needed_for_top3",
        "(9 * day_usage - 10 * usage_above + 10 * usage_count - 1) DIV (10 * usage_count) AS needed_for_90",
    )
    return cutoffs_df.groupBy(*CHAIN_DAY_KEY).agg(
        expr("sum(venues) AS venues"),
        expr("sum(venues * share * share) AS hhi"),
        expr("sum(greatest(least(needed_for_top3, venues), 0) * share) AS top3_share"),
        expr("sum(greatest(least(needed_for_90, venues), 0)) AS venues_for_90"),
    )


def summarize_venue_lifecycle(daily_df: DataFrame) -> DataFrame:
    """Summarize each venue's active range, streaks and gaps, counting loaded days so outages don't break streaks."""
    venue_window = Window.partitionBy(*VENUE_KEY).orderBy("day_no")
    active_days_df = daily_df.join(
        get_loaded_days(daily_df), list(CHAIN_DAY_KEY)
    ).withColumns(
        {
            "pause": col("day_no") - lag("day_no").over(venue_window) - 1,
            "streak": col("day_no") - row_number().over(venue_window),
        }
    )
    streaks_df = active_days_df.withColumn(
        "streak_days", count("*").over(Window.partitionBy(*VENUE_KEY, "streak"))
    )
    return streaks_df.groupBy(*VENUE_KEY).agg(
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("count(*) AS active_days"),
        expr("max(streak_days) AS longest_streak"),
        expr("coalesce(max(pause), 0L) AS longest_pause"),
        expr("min(day_count - day_no) AS idle_days"),
    )


def cross_chain_venue_matrix(totals_df: DataFrame, chains: Sequence[str]) -> DataFrame:
    """Pivot each venue's all-time usage into one column per chain, and add the chain with the highest usage."""
    chain_usage_cols = [
        F.sum(when(col("chain_id") == chain, col("usage_count")).otherwise(0)).alias(
            f"{chain}_usage"
        )
        for chain in chains
    ]
    return (
        filter_rollup(totals_df, chains)
        .groupBy("dex_name")
        .agg(
            *chain_usage_cols,
            F.sum("usage_count").alias("total_usage"),
            count("*").alias("chains"),
            most_common("chain_id", "usage_count").alias("main_chain"),
        )
    )


def detect_hourly_usage_spikes(
    hourly_df: DataFrame, factor: float = SPIKE_FACTOR, min_usage: int = SPIKE_MIN_USAGE
) -> DataFrame:
    """Return the hours in which a venue's usage exceeds `factor` times its median for that hour of the day.

    The median covers the chain's previous seven loaded days. Days without a row count as 0.
    """
    days = SPIKE_HISTORY_DAYS
    lookback_window = (
        Window.partitionBy(*VENUE_KEY, "hour").orderBy("day_no").rangeBetween(-days, -1)
    )
    return (
        hourly_df.join(get_loaded_days(hourly_df), list(CHAIN_DAY_KEY))
        .withColumn("history", collect_list("usage_count").over(lookback_window))
        .filter((col("day_no") > days) & (col("usage_count") >= min_usage))
        .withColumn(
            "baseline",
            expr(
                f"sort_array(history || array_repeat(0L, {days} - size(history)))[{days // 2}]"
            ),
        )
        .filter(col("usage_count") > col("baseline") * factor)
        .select(*VENUE_HOUR_KEY, "usage_count", "baseline")
    )
