"""Dashboard KPIs and chart series computed from the stored rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from routelens.jobs.report import DateViews, Report
from routelens.operators import dashboard
from routelens.queries.inputs import create_output_folder, history, create_store
from routelens.sources.dataset import Dataset, open_dataset
from routelens.store import ROLLUPS


def dashboard_report(
    spark: SparkSession, dataset: str | Dataset, date: dt.date | None = None
) -> DataFrame:
    """Publish the report for the configured chains and return the data points of every panel."""
    data = open_dataset(spark, dataset)
    report = Report(spark, create_output_folder(data, "report"))
    report.publish(create_store(data, ROLLUPS), data.chains, date)
    return report.points()


def dashboard_date_views(
    spark: SparkSession, dataset: str | Dataset, date: dt.date | None = None
) -> DataFrame:
    """Publish a dashboard view per selectable date for the configured chains and return all data points."""
    data = open_dataset(spark, dataset)
    views = DateViews(spark, create_output_folder(data, "report"))
    views.publish(create_store(data, ROLLUPS), data.chains, date)
    return views.points()


def dashboard_slice(
    spark: SparkSession,
    dataset: str | Dataset,
    chain: str = "bsc",
    date: dt.date | None = dt.date(2025, 2, 14),
) -> DataFrame:
    """Return the hourly, daily and all-time rows for a chain and date, or for all dates if `date` is None."""
    return dashboard.dashboard_slice(
        *history(open_dataset(spark, dataset), ROLLUPS).values(), chain, date
    )


def kpi_all_time(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return all-time usage, order and active venue counts per chain."""
    return dashboard.kpi_all_time(open_dataset(spark, dataset).table("stored_totals"))


def kpi_by_date(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return usage, order and active venue counts per chain and date."""
    return dashboard.kpi_by_date(open_dataset(spark, dataset).table("stored_daily"))


def daily_series(
    spark: SparkSession, dataset: str | Dataset, date: dt.date | None = None
) -> DataFrame:
    """Return zero-filled usage by date and venue for the stacked daily chart, optionally filtered to `date`."""
    return dashboard.daily_series(
        open_dataset(spark, dataset).table("stored_daily"), date
    )


def daily_share_series(
    spark: SparkSession, dataset: str | Dataset, date: dt.date | None = None
) -> DataFrame:
    """Return zero-filled share by date and venue for the stacked percentage chart, optionally filtered to `date`."""
    return dashboard.daily_share_series(
        open_dataset(spark, dataset).table("stored_daily"), date
    )


def hourly_series(
    spark: SparkSession, dataset: str | Dataset, date: dt.date | None = None
) -> DataFrame:
    """Return zero-filled usage by hour and venue for the stacked hourly chart, optionally filtered to `date`."""
    return dashboard.hourly_series(
        open_dataset(spark, dataset).table("stored_hourly"), date
    )


def usage_distribution(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return each venue's all-time share of its chain's usage for the distribution chart."""
    return dashboard.usage_distribution(
        open_dataset(spark, dataset).table("stored_totals")
    )


def top_venues(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return the top 15 venues by usage for each chain, with display labels."""
    return dashboard.top_venues(open_dataset(spark, dataset).table("stored_totals"))


def selector_options(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return the dates and chains available in the dashboard selectors."""
    return dashboard.selector_options(
        open_dataset(spark, dataset).table("stored_daily")
    )


def latest_daily_rows(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return the ten most recent daily rows for each chain as a preview."""
    return dashboard.latest_daily_rows(
        open_dataset(spark, dataset).table("stored_daily")
    )
