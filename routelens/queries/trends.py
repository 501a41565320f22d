"""Venue trends and comparisons computed from the stored rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routelens.operators import trends
from routelens.sources.dataset import Dataset, open_dataset


def rolling_share_trend(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute each venue's usage and share over trailing 7-day and 30-day windows, for trend lines."""
    return trends.compute_rolling_share(
        open_dataset(spark, dataset).table("stored_daily")
    )


def weekly_venue_moves(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute weekly venue rankings, with rank changes and new entries to the top 15."""
    return trends.compute_weekly_rank_changes(
        open_dataset(spark, dataset).table("stored_daily")
    )


def venue_concentration(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Measure the concentration of venue usage per chain and day."""
    return trends.compute_venue_concentration(
        open_dataset(spark, dataset).table("stored_daily")
    )


def venue_lifecycle(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Summarize each venue's first activity, inactivity gaps and last activity."""
    return trends.summarize_venue_lifecycle(
        open_dataset(spark, dataset).table("stored_daily")
    )


def cross_chain_venue_matrix(
    spark: SparkSession,
    dataset: str | Dataset,
    chains: Sequence[str] = ("bsc", "eth", "base", "sol"),
) -> DataFrame:
    """Pivot each venue's all-time usage into one column for each of the given chains."""
    return trends.cross_chain_venue_matrix(
        open_dataset(spark, dataset).table("stored_totals"), chains
    )


def hourly_usage_spikes(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Detect hours in which a venue's usage far exceeds its baseline for that hour of day."""
    return trends.detect_hourly_usage_spikes(
        open_dataset(spark, dataset).table("stored_hourly")
    )
