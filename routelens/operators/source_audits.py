"""Completeness and timeliness audits for source data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    floor,
    isnotnull,
    lag,
    lit,
    max_by,
    when,
)

from routelens.days import ChainDay, days_between
from routelens.functions.paths import parse_partition_values, is_data_file
from routelens.functions.ratios import unrounded_percentage
from routelens.functions.times import (
    HOUR,
    hour_start,
    parse_block_time,
    seconds_between,
)
from routelens.plans.groups import skew_join_aggregate
from routelens.plans.parameters import create_chain_day_df, create_parameter_df
from routelens.schemas import CHAIN_DAY_KEY, SWAP_DEDUP_KEY

# The UTC hour at which the daily job loads the previous day.
DAILY_RUN_HOUR = 9

# All late files are assumed to have arrived this many days after a day ends.
SETTLING_DAYS = 3


def get_data_files(listing: DataFrame) -> DataFrame:
    """Filter the listing to swap data files and add the chain, date and hour partition values from their paths."""
    files = listing.filter(is_data_file(col("path")))
    return files.withColumns(parse_partition_values(col("path"))).withColumnRenamed(
        "chain", "chain_id"
    )


def check_source_availability(
    listing: DataFrame, expected_days: Sequence[ChainDay]
) -> DataFrame:
    """Count files, bytes and hours for each expected chain-day, flagging those without files as `missing`."""
    file_stats = (
        get_data_files(listing)
        .groupBy(*CHAIN_DAY_KEY)
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            count_distinct("hour").alias("hours_covered"),
        )
    )
    availability = create_chain_day_df(listing.sparkSession, expected_days).join(
        file_stats, list(CHAIN_DAY_KEY), "left"
    )
    return availability.fillna(0).selectExpr("*", "file_count = 0 AS missing")


def reload_plan(
    listing: DataFrame, run_log: DataFrame, chains: Sequence[str], as_of: dt.date
) -> DataFrame:
    """Return the chain-days before `as_of` that need loading: never loaded, loaded empty, or with late files."""
    last_loads = (
        run_log.filter("status = 'success'")
        .groupBy("chain_id", col("run_date").alias("date"))
        .agg(
            F.max("run_id").alias("last_run_id"),
            max_by("start_time", "run_id").alias("loaded_at"),
            max_by("records_processed", "run_id").alias("records"),
        )
    )
    files = get_data_files(listing).filter(
        col("chain_id").isin(list(chains)) & (col("date") < as_of)
    )
    daily_file_counts = (
        skew_join_aggregate(files, last_loads, CHAIN_DAY_KEY, "left")
        .groupBy(*CHAIN_DAY_KEY, "last_run_id", "records")
        .agg(
            expr("count(*) AS file_count"),
            expr(
                "count_if(loaded_at IS NULL OR modified_at > loaded_at) AS late_files"
            ),
        )
    )
    return daily_file_counts.selectExpr(
        *CHAIN_DAY_KEY,
        """CASE WHEN last_run_id IS NULL THEN 'never_loaded'
                WHEN coalesce(records, 0) = 0 THEN 'empty_load'
                WHEN late_files > 0 THEN 'late_files' END AS reason""",
        "file_count",
        "late_files",
        "last_run_id",
    ).filter("reason IS NOT NULL")


def source_hour_gaps(
    swaps: DataFrame, chains: Sequence[str], start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Find outages: consecutive hours with no swaps on a chain, from `start_date` to `end_date` inclusive.

    Gaps are detected between successive hours that have swaps. A sentinel hour on each side of the range
    captures leading and trailing gaps.
    """
    total_hours = 24 * len(days_between(start_date, end_date))
    observed_hours = (
        swaps.filter(
            col("chain_id").isin(list(chains))
            & col("date").between(start_date, end_date)
        )
        .filter("hour BETWEEN 0 AND 23")
        .select(
            "chain_id",
            (datediff("date", lit(start_date)) * 24 + col("hour")).alias("hour_no"),
        )
    )
    sentinels = [
        (chain, hour_offset) for chain in chains for hour_offset in (-1, total_hours)
    ]
    hours = observed_hours.unionByName(
        create_parameter_df(
            swaps.sparkSession, sentinels, "chain_id string, hour_no int"
        )
    )
    first_empty = (
        lag("hour_no").over(Window.partitionBy("chain_id").orderBy("hour_no")) + 1
    )
    gaps = (
        hours.distinct()
        .withColumn("first_empty", first_empty)
        .filter("first_empty < hour_no")
    )
    return gaps.select(
        "chain_id",
        hour_start(lit(start_date), col("first_empty")).alias("gap_start"),
        hour_start(lit(start_date), col("hour_no")).alias("gap_end"),
        expr("CAST(hour_no - first_empty AS bigint) AS hours"),
    )


def late_swap_impact(
    swaps: DataFrame, listing: DataFrame, run_hour: int = DAILY_RUN_HOUR
) -> DataFrame:
    """Count swaps per chain-day that arrived after the daily run, and those in the wrong hour or date partition.

    Swaps are pre-aggregated by file, so the join with the listing has one row per file on both sides.
    """
    event_hour = floor(
        seconds_between(hour_start("date", 0), parse_block_time("block_time")) / HOUR
    )
    per_file = (
        swaps.withColumn("true_hour", event_hour)
        .groupBy(*CHAIN_DAY_KEY, "file_id")
        .agg(
            expr("count(*) AS swaps"),
            expr("count_if(true_hour IS NULL) AS no_time"),
            expr(
                "count_if(true_hour <> hour OR true_hour NOT BETWEEN 0 AND 23) AS wrong_hour"
            ),
            expr("count_if(true_hour NOT BETWEEN 0 AND 23) AS wrong_day"),
        )
    )
    arrivals = per_file.join(listing, "file_id", "left").withColumn(
        "run_time", hour_start("date", 24 + run_hour)
    )
    return arrivals.groupBy(*CHAIN_DAY_KEY).agg(
        expr("sum(swaps) AS swap_count"),
        expr("sum(if(modified_at > run_time, swaps, 0)) AS missed_by_run"),
        expr("sum(if(modified_at IS NULL, swaps, 0)) AS unlisted"),
        *(
            F.sum(column).alias(column)
            for column in ("no_time", "wrong_hour", "wrong_day")
        ),
    )


def compute_completeness_curve(
    swaps: DataFrame,
    listing: DataFrame,
    as_of: dt.date,
    settling_days: int = SETTLING_DAYS,
) -> DataFrame:
    """Compute the percentage of a chain's swaps available `wait_hours` after day end, for each wait that adds swaps.

    Only days that ended at least `settling_days` before `as_of` are included, since newer days would look complete
    before their late files arrive. Swaps from unlisted files get a row with null `wait_hours`, and the curve falls
    short of 100 by their share.
    """
    settled = swaps.filter(col("date") < as_of - dt.timedelta(days=settling_days))
    per_file = (
        settled.groupBy(*CHAIN_DAY_KEY, "file_id")
        .agg(count("*").alias("swaps"))
        .join(listing, "file_id", "left")
    )
    hours_late = ceil(seconds_between(hour_start("date", 24), "modified_at") / HOUR)
    wait_hours = when(hours_late < 0, 0).otherwise(hours_late).alias("wait_hours")
    delay_histogram = per_file.groupBy("chain_id", wait_hours).agg(
        F.sum("swaps").alias("swap_count")
    )
    chain_window = Window.partitionBy("chain_id")
    cumulative_swaps = F.sum("swap_count").over(
        chain_window.orderBy(asc_nulls_last("wait_hours"))
    )
    completeness = unrounded_percentage(
        cumulative_swaps, F.sum("swap_count").over(chain_window)
    )
    return delay_histogram.withColumn(
        "completeness", when(isnotnull("wait_hours"), completeness)
    )


def reconcile_feed(swaps: DataFrame, feed: DataFrame) -> DataFrame:
    """Count records per chain-day that match one-to-one across both sources, and those found in only one.

    Requests aren't compared, because the feed may format the same document differently.
    """
    match_key = [column for column in SWAP_DEDUP_KEY if column != "request"]
    combined = swaps.selectExpr(*match_key, "false AS from_feed").unionByName(
        feed.selectExpr(*match_key, "true AS from_feed")
    )
    source_counts = combined.groupBy(*match_key).agg(
        expr("count_if(NOT from_feed) AS in_parquet"),
        expr("count_if(from_feed) AS in_feed"),
    )
    return source_counts.groupBy(*CHAIN_DAY_KEY).agg(
        expr("sum(least(in_parquet, in_feed)) AS matched"),
        expr("sum(greatest(in_parquet - in_feed, 0)) AS only_parquet"),
        expr("sum(greatest(in_feed - in_parquet, 0)) AS only_feed"),
    )
