"""Venue usage computed directly from the raw swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelens.operators import rollups
from routelens.queries.inputs import get_filtered_legs, get_filtered_swaps
from routelens.sources.dataset import Dataset, open_dataset


def route_legs(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return one row per route leg (a single use of a venue) for swaps that pass the chain and token filters."""
    return get_filtered_legs(open_dataset(spark, dataset)).drop("block_time", "file_id")


def hourly_usage(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Aggregate leg count, total weight and distinct orders per chain, hour and venue."""
    return rollups.aggregate_hourly_usage(
        get_filtered_legs(open_dataset(spark, dataset))
    )


def daily_share(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute each venue's share of usage per chain and day."""
    return rollups.compute_daily_share(get_filtered_legs(open_dataset(spark, dataset)))


def period_share(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute each venue's usage, distinct orders and share of its chain over all dates."""
    return rollups.period_share(get_filtered_legs(open_dataset(spark, dataset)))


def block_time_usage(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Aggregate hourly and daily usage by on-chain event time rather than by ingestion partition."""
    return rollups.block_time_usage(get_filtered_swaps(open_dataset(spark, dataset)))


def true_order_kpis(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Count distinct orders per day and overall, and measure how much the dashboard overcounts them."""
    return rollups.compute_distinct_order_kpis(
        get_filtered_legs(open_dataset(spark, dataset))
    )


def lenient_route_usage(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Aggregate daily usage, including legs that can be recovered from irregularly structured routes."""
    return rollups.aggregate_lenient_daily_usage(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def deduplicated_daily_usage(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Aggregate daily usage from deduplicated swaps and count the extra legs that duplicates contribute."""
    return rollups.deduplicated_daily_usage(
        get_filtered_swaps(open_dataset(spark, dataset))
    )
