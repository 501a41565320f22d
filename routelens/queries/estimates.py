"""Sketch-based estimates and model predictions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from routelens.models import forecast, lead_venue, unusual_traffic, venue_profiles
from routelens.operators import sketches
from routelens.plans.scratch import materialize
from routelens.plans.writing import create_rebalanced_writer, replace_partitions
from routelens.queries.inputs import (
    get_filtered_legs,
    get_filtered_swaps,
    create_output_folder,
    swap_filter,
)
from routelens.sources.dataset import Dataset, open_dataset

logger = logging.getLogger(__name__)


def approx_unique_orders(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Estimate each venue's distinct orders per week and overall from a stored table of daily sketches."""
    data = open_dataset(spark, dataset)
    sketches_df = sketches.build_daily_order_sketches(get_filtered_legs(data))
    output_path = create_output_folder(data, "order-sketches")
    replace_partitions(create_rebalanced_writer(sketches_df, ["date"]), output_path)
    return sketches.estimate_orders_per_period(
        spark.read.schema(sketches_df.schema).parquet(output_path)
    )


def approx_venue_order_overlap(
    spark: SparkSession, dataset: str | Dataset
) -> DataFrame:
    """Estimate the number of orders shared by each pair of top venues, which the dashboard double-counts."""
    return sketches.estimate_venue_order_overlap(
        get_filtered_legs(open_dataset(spark, dataset))
    )


def approx_delay_quantiles(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Estimate quantiles of the delay from a swap's block to file arrival, to choose a safe time for the daily run."""
    data = open_dataset(spark, dataset)
    return sketches.estimate_delay_quantiles(
        data.table("swaps"), data.table("source_files")
    )


def approx_heavy_token_pairs(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Find the token pairs with about 1% or more of their chain's swaps, without counting every pair."""
    return sketches.find_heavy_hitter_pairs(open_dataset(spark, dataset).table("swaps"))


def venue_usage_forecast(
    spark: SparkSession,
    dataset: str | Dataset,
    trained_until: dt.date = dt.date(2025, 2, 23),
) -> DataFrame:
    """Forecast each venue's usage for the week after `trained_until`, alongside a baseline and the actuals."""
    forecast_df = materialize(
        forecast.forecast_usage(
            open_dataset(spark, dataset).table("stored_daily"), trained_until
        )
    )
    logger.info(
        "Held-out absolute error: model %.1f, baseline %.1f",
        *forecast.compute_held_out_error(forecast_df),
    )
    return forecast_df


def lead_venue_classifier(
    spark: SparkSession,
    dataset: str | Dataset,
    trained_until: dt.date = dt.date(2025, 3, 13),
) -> DataFrame:
    """Predict the first venue in each token pair's routes after `trained_until` and report the accuracy."""
    return lead_venue.evaluate_lead_venues(
        get_filtered_swaps(open_dataset(spark, dataset)), trained_until
    )


def venue_profile_clusters(
    spark: SparkSession, dataset: str | Dataset, profiles_path: str | None = None
) -> DataFrame:
    """Cluster venues by time-of-day profile and write each cluster's mean profile to `profiles_path`."""
    data = open_dataset(spark, dataset)
    clustering = venue_profiles.cluster_profiles(
        venue_profiles.build_venue_profiles(data.table("stored_hourly"))
    )
    clustering.clusters.write.parquet(
        profiles_path or f"{create_output_folder(data, 'clusters')}/mean_profiles"
    )
    return clustering.venues


def unusual_traffic_scores(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute an anomaly score for each token and order, and flag candidates for exclusion."""
    data = open_dataset(spark, dataset)
    return unusual_traffic.score_traffic(data.table("swaps"), swap_filter(data))


def new_listing_screen(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Flag newly listed tokens and their orders that resemble test or bot traffic, for exclusion before aggregation."""
    data = open_dataset(spark, dataset)
    return unusual_traffic.score_traffic(data.table("listing_swaps"), swap_filter(data))
