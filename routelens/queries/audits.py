"""Data quality checks on the store, the sources and the swaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from routelens.days import build_chain_days, days_before
from routelens.jobs.load import INITIAL_DAYS
from routelens.jobs.preflight import check_source
from routelens.jobs.quarantine import Quarantine
from routelens.operators import source_audits, store_audits, swap_audits
from routelens.operators.rollups import aggregate_hourly_and_daily_usage
from routelens.operators.totals import canonicalize_totals
from routelens.plans.scratch import materialize
from routelens.queries.inputs import (
    AS_OF,
    get_filtered_legs,
    get_filtered_swaps,
    create_output_folder,
    history,
    swap_filter,
)
from routelens.sources.dataset import Dataset, open_dataset
from routelens.sources.feed import parse_feed_swaps
from routelens.store import TABLES


def store_coverage(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Summarize the daily table's date range, days, rows and venues per chain and overall, to verify a load."""
    return store_audits.store_coverage(
        open_dataset(spark, dataset).table("stored_daily")
    )


def load_status(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF, days: int = 30
) -> DataFrame:
    """Report the load status of the four stored tables per configured chain and recent day, including gaps."""
    data = open_dataset(spark, dataset)
    return store_audits.get_load_status(
        *history(data, TABLES).values(),
        build_chain_days(data.chains, days_before(as_of, days)),
    )


def load_preview(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Dry-run a load of all swaps, reporting records per chain-day and the rows it would add, change or remove."""
    data = open_dataset(spark, dataset)
    usage_df = materialize(aggregate_hourly_and_daily_usage(get_filtered_legs(data)))
    return store_audits.preview_load(
        usage_df, data.table("stored_hourly"), data.table("stored_daily")
    )


def last_run(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return each chain's latest run and last successfully loaded day, for monitoring."""
    return store_audits.get_latest_runs(open_dataset(spark, dataset).table("run_log"))


def run_log_audit(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Check the stored record counts against the run log for each chain-day."""
    data = open_dataset(spark, dataset)
    return store_audits.audit_run_log(
        data.table("run_log"), data.table("stored_hourly"), data.table("stored_daily")
    )


def hourly_daily_reconciliation(
    spark: SparkSession, dataset: str | Dataset
) -> DataFrame:
    """Return the venue-days on which the hourly and daily tables don't match."""
    data = open_dataset(spark, dataset)
    return store_audits.reconcile_hourly_and_daily(
        data.table("stored_hourly"), data.table("stored_daily")
    )


def totals_drift_audit(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Measure drift between the totals and daily tables caused by double counting and missed loads."""
    data = open_dataset(spark, dataset)
    return store_audits.audit_totals_drift(
        data.table("stored_totals"), data.table("stored_daily")
    )


def venue_name_variants(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Find venues stored under multiple spellings and propose a canonical name for each."""
    return store_audits.find_venue_name_variants(
        open_dataset(spark, dataset).table("stored_totals")
    )


def canonical_venue_totals(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Recompute the all-time totals and shares using canonical venue names."""
    return canonicalize_totals(open_dataset(spark, dataset).table("stored_totals"))


def source_availability(
    spark: SparkSession,
    dataset: str | Dataset,
    as_of: dt.date = AS_OF,
    days: int = INITIAL_DAYS,
) -> DataFrame:
    """Report the source files per configured chain and recent day, with a warning where there are none."""
    data = open_dataset(spark, dataset)
    return check_source(
        data.table("source_files"),
        build_chain_days(data.chains, days_before(as_of, days)),
    )


def reload_plan(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF
) -> DataFrame:
    """List the chain-days that need reloading, with the reason for each."""
    data = open_dataset(spark, dataset)
    return source_audits.reload_plan(
        data.table("source_files"), data.table("run_log"), data.chains, as_of
    )


def source_hour_gaps(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF, days: int = 14
) -> DataFrame:
    """Find recent outages: consecutive hours in which a configured chain delivered no swaps."""
    data = open_dataset(spark, dataset)
    dates = days_before(as_of, days)
    return source_audits.source_hour_gaps(
        data.table("swaps"), data.chains, dates[0], dates[-1]
    )


def late_swap_impact(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Count the swaps that arrive after the daily run and those stored in the wrong hour or date partition."""
    data = open_dataset(spark, dataset)
    return source_audits.late_swap_impact(
        data.table("swaps"), data.table("source_files")
    )


def landing_curve(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF
) -> DataFrame:
    """Measure a day's swap completeness after each additional hour of delay, to weigh a later run against reloads."""
    data = open_dataset(spark, dataset)
    return source_audits.compute_completeness_curve(
        data.table("swaps"), data.table("source_files"), as_of
    )


def feed_reconciliation(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Measure the overlap between the Parquet source and the JSON feed, as a check before combining them."""
    data = open_dataset(spark, dataset)
    return source_audits.reconcile_feed(
        data.table("swaps"), parse_feed_swaps(data.table("swap_feed"))
    )


def swap_filter_funnel(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Break down raw swaps by outcome: which filter drops them, or whether they produce legs."""
    data = open_dataset(spark, dataset)
    return swap_audits.build_swap_filter_funnel(data.table("swaps"), swap_filter(data))


def request_quarantine(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Quarantine every swap whose request can't be parsed and return the quarantine table."""
    data = open_dataset(spark, dataset)
    quarantine = Quarantine(spark, create_output_folder(data, "quarantine"))
    quarantine.screen(data.table("swaps"))
    return quarantine.read()


def exclusion_impact(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Measure what each token exclusion filters out, and what it misses because of case or whitespace."""
    data = open_dataset(spark, dataset)
    return swap_audits.measure_exclusion_impact(
        data.table("swaps"), data.excluded_tokens
    )


def weight_split_audit(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Check how often the weights within a sub-router sum to 100, to assess the reliability of `total_weight`."""
    return swap_audits.weight_split_audit(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def request_schema_drift(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Report which fields and types appear in requests and when, to detect upstream schema drift."""
    return swap_audits.request_schema_drift(open_dataset(spark, dataset).table("swaps"))
