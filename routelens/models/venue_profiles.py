"""Clustering of venues by their hour-of-day usage profiles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import materialize_and_count
from routelens.schemas import VENUE_KEY

CLUSTERS = 4
MIN_USAGE = 50

_HOURS = range(24)


class ClusteringResult(NamedTuple):
    """Each venue's cluster and centroid distance (`venues`), and each cluster's size and mean profile (`clusters`)."""

    venues: DataFrame
    clusters: DataFrame


def build_venue_profiles(hourly: DataFrame, min_usage: int = MIN_USAGE) -> DataFrame:
    """Build the `profile` of 24 hourly fractions and the earliest `peak_hour` for venues that meet `min_usage`."""
    hourly_sums_sql = ", ".join(
        f"sum(if(hour = {hour}, usage_count, 0))" for hour in _HOURS
    )
    return (
        hourly.filter("hour BETWEEN 0 AND 23 AND usage_count > 0")
        .groupBy(*VENUE_KEY)
        .agg(
            F.sum("usage_count").alias("usage_count"),
            expr(f"array({hourly_sums_sql}) AS by_hour"),
        )
        .filter(col("usage_count") >= min_usage)
        .selectExpr(
            *VENUE_KEY,
            "usage_count",
            "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "transform(by_hour, legs -> legs / usage_count) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = CLUSTERS, seed: int = 1
) -> ClusteringResult:
    """Run k-means on the profiles of all chains together, producing at most `num_clusters` clusters."""
    profiles, venue_count = materialize_and_count(profiles)
    if min(venue_count, num_clusters) > 1:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        # The block solver fails when there are fewer distinct profiles than clusters.
        model = KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster"
        ).fit(features)
        assignments = model.transform(features).drop("features")
    else:
        assignments = profiles.withColumn("cluster", lit(0))

    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS mean_profile"
    )
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("venues"), mean_profile
    )
    venues = skew_join_aggregate(assignments, centroids, ["cluster"]).selectExpr(
        *VENUE_KEY,
        "usage_count",
        "peak_hour",
        "cluster",
        """sqrt(aggregate(zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2)),
                          0D, (total, square) -> total + square)) AS distance""",
    )
    return ClusteringResult(venues, centroids)
