"""Coverage and consistency audits for the stored tables and the run log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, max_by, struct

from routelens.days import ChainDay
from routelens.functions.text import venue_match_key
from routelens.operators.rollups import rollup_aggregates
from routelens.plans.columns import union_by_name
from routelens.plans.groups import skew_join_aggregate, most_common
from routelens.plans.parameters import create_chain_day_df, within_chain_days
from routelens.schemas import (
    CHAIN_KEY,
    CHAIN_DAY_KEY,
    MEASURES,
    VENUE_KEY,
    VENUE_DAY_KEY,
    VENUE_HOUR_KEY,
)

_DRIFT_COLUMNS = {
    "usage_drift": "usage_count",
    "weight_drift": "total_weight",
    "orders_drift": "unique_orders",
}


def store_coverage(daily: DataFrame) -> DataFrame:
    """Return the date range and row, day and venue counts per chain, plus an overall row even for an empty table."""
    aggregates = [
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
        count("*").alias("records"),
        count_distinct("date").alias("days"),
        count_distinct("dex_name").alias("dexes"),
    ]
    per_chain = (
        daily.groupBy(*CHAIN_KEY).agg(*aggregates).selectExpr("'chain' AS scope", "*")
    )
    return per_chain.unionByName(
        daily.agg(*aggregates).selectExpr("'all' AS scope", "'all' AS chain_id", "*")
    )


def count_stored_records(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Count hourly plus daily rows per chain-day, matching the run log's definition of records."""
    keys = hourly.select(*CHAIN_DAY_KEY).unionByName(daily.select(*CHAIN_DAY_KEY))
    return keys.groupBy(*CHAIN_DAY_KEY).agg(count("*").alias("stored_records"))


def get_load_status(
    hourly: DataFrame,
    daily: DataFrame,
    totals: DataFrame,
    run_log: DataFrame,
    expected_days: Sequence[ChainDay],
) -> DataFrame:
    """Summarize all four tables for each expected chain-day, to show whether its load is complete."""
    status = create_chain_day_df(hourly.sparkSession, expected_days)
    for name, rollup in (("hourly", hourly), ("daily", daily)):
        aggregates = [
            count("*").alias(f"{name}_rows"),
            F.sum("usage_count").alias(f"{name}_legs"),
        ]
        per_day = (
            rollup.filter(within_chain_days(expected_days))
            .groupBy(*CHAIN_DAY_KEY)
            .agg(*aggregates)
        )
        status = status.join(per_day, list(CHAIN_DAY_KEY), "left")
    chain_totals = totals.groupBy(*CHAIN_KEY).agg(
        F.sum("usage_count").alias("chain_total")
    )
    run_statuses = (
        run_log.groupBy("chain_id", "run_date")
        .agg(max_by("status", "run_id"))
        .toDF(*CHAIN_DAY_KEY, "status")
    )
    status = (
        status.join(chain_totals, "chain_id", "left")
        .join(run_statuses, list(CHAIN_DAY_KEY), "left")
        .fillna(0)
    )
    return status.select(
        *CHAIN_DAY_KEY,
        "hourly_rows",
        "daily_rows",
        "hourly_legs",
        "daily_legs",
        "chain_total",
        "status",
    )


def preview_load(usage: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Dry-run a load by diffing `aggregate_hourly_and_daily_usage` output against the store, per chain-day."""
    stored = skew_join_aggregate(
        union_by_name([hourly, daily]),
        usage.select(*CHAIN_DAY_KEY).distinct(),
        CHAIN_DAY_KEY,
        "semi",
    )
    combined = union_by_name(
        [usage.withColumn("is_new", lit(True)), stored.withColumn("is_new", lit(False))]
    )
    records = combined.groupBy(*VENUE_HOUR_KEY).agg(
        expr("any(is_new) AS in_load"),
        expr("any(NOT is_new) AS in_store"),
        expr(
            " AND ".join(f"min({measure}) = max({measure})" for measure in MEASURES)
        ).alias("equal"),
    )
    return records.groupBy(*CHAIN_DAY_KEY).agg(
        expr("count_if(in_load) AS records"),
        expr("count_if(NOT in_store) AS added"),
        expr("count_if(NOT equal) AS changed"),
        expr("count_if(NOT in_load) AS removed"),
    )


def get_latest_runs(run_log: DataFrame) -> DataFrame:
    """Return each chain's latest run and last successfully loaded date, flagging the latest run overall."""
    run_columns = [
        "run_id",
        "run_date",
        "start_time",
        "end_time",
        "status",
        "records_processed",
        "error_message",
    ]
    per_chain = run_log.groupBy(*CHAIN_KEY).agg(
        max_by(struct(*run_columns), "run_id").alias("run"),
        expr("max(run_date) FILTER (WHERE status = 'success') AS last_success_date"),
    )
    latest_run = run_log.agg(F.max("run_id").alias("newest_id"))
    return per_chain.join(
        latest_run, expr("run.run_id = newest_id"), "left"
    ).selectExpr(
        "chain_id", "run.*", "newest_id IS NOT NULL AS is_latest", "last_success_date"
    )


def audit_run_log(run_log: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Reconcile logged record counts with stored record counts for each chain-day."""
    logged = run_log.groupBy("chain_id", col("run_date").alias("date")).agg(
        expr("count(*) AS attempts"),
        expr("count_if(status = 'failed') AS failures"),
        expr("max_by(status, run_id) AS last_status"),
        expr("max_by(records_processed, run_id) AS logged_records"),
    )
    comparison = count_stored_records(hourly, daily).join(
        logged, list(CHAIN_DAY_KEY), "full"
    )
    return comparison.fillna(0, ["stored_records", "attempts", "failures"]).selectExpr(
        "*",
        """CASE WHEN attempts = 0 THEN 'not_logged'
                WHEN last_status <> 'success' THEN 'not_finished'
                WHEN coalesce(logged_records, 0) = stored_records THEN 'agrees'
                WHEN stored_records = 0 THEN 'rows_missing'
                ELSE 'count_differs' END AS finding""",
    )


def reconcile_hourly_and_daily(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the venue-days where the hourly and daily tables are inconsistent, e.g. after a partial load."""
    hourly_totals = hourly.groupBy(*VENUE_DAY_KEY).agg(
        F.sum("usage_count").alias("hourly_count"),
        F.sum("total_weight").alias("hourly_weight"),
        F.max("unique_orders").alias("fewest_possible"),
        F.sum("unique_orders").alias("most_possible"),
    )
    daily_totals = daily.withColumnsRenamed(
        {"usage_count": "daily_count", "total_weight": "daily_weight"}
    )
    comparison = hourly_totals.join(
        daily_totals, list(VENUE_DAY_KEY), "full"
    ).selectExpr(
        *VENUE_DAY_KEY,
        "hourly_count",
        "daily_count",
        "hourly_weight",
        "daily_weight",
        """CASE WHEN daily_count IS NULL THEN 'daily_missing'
                WHEN hourly_count IS NULL THEN 'hourly_missing'
                WHEN hourly_count <> daily_count THEN 'usage_differs'
                WHEN hourly_weight <> daily_weight THEN 'weight_differs'
                WHEN unique_orders NOT BETWEEN fewest_possible AND most_possible THEN 'orders_impossible'
           END AS problem""",
    )
    return comparison.filter("problem IS NOT NULL")


def audit_totals_drift(totals: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the drift between each venue's stored totals and the sum of its daily rows."""
    daily_sums = daily.groupBy(*VENUE_KEY).agg(
        *rollup_aggregates(), F.min("date").alias("first_date")
    )
    comparison = totals.alias("stored").join(
        daily_sums.alias("summed"), list(VENUE_KEY), "full"
    )
    return comparison.selectExpr(
        *VENUE_KEY,
        *(
            f"coalesce(stored.{measure}, 0) - coalesce(summed.{measure}, 0) AS {alias}"
            for alias, measure in _DRIFT_COLUMNS.items()
        ),
        """CASE WHEN stored.usage_count IS NULL THEN 'no_total'
                WHEN summed.usage_count IS NULL THEN 'no_daily'
                WHEN usage_drift > 0 THEN 'over'
                WHEN usage_drift < 0 THEN 'under'
                WHEN weight_drift <> 0 OR orders_drift <> 0 THEN 'other_drift'
                ELSE 'equal' END AS finding""",
        "coalesce(first_seen > first_date, false) AS first_seen_late",
    )


def find_venue_name_variants(totals: DataFrame) -> DataFrame:
    """Find venues with multiple name variants, proposing the most used variant as the canonical name."""
    keyed = totals.withColumn("match_key", venue_match_key("dex_name"))
    groups = keyed.groupBy("chain_id", "match_key").agg(
        count("*").alias("spellings"),
        most_common("dex_name", "usage_count").alias("canonical_name"),
        F.sum("usage_count").alias("group_usage"),
    )
    variants = skew_join_aggregate(
        keyed, groups.filter("spellings > 1"), ["chain_id", "match_key"]
    )
    return variants.select(
        *VENUE_KEY, "match_key", "canonical_name", "usage_count", "group_usage"
    )
