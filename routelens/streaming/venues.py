"""Streaming views of venue usage. Writes are idempotent, so a replayed batch is never double-counted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, window

from routelens.days import ChainDay
from routelens.functions.times import hour_label, utc_date
from routelens.operators.legs import SwapFilter, swap_legs
from routelens.operators.rollups import additive_aggregates, get_swaps_with_block_time
from routelens.operators.trends import rank_venues
from routelens.plans.scratch import materialize
from routelens.plans.writing import create_rebalanced_writer, replace_partitions
from routelens.schemas import CHAIN_KEY, VENUE_KEY
from routelens.streaming.job import MicroBatchJob
from routelens.streaming.tables import (
    BatchTable,
    filter_prior_batches,
    merge_by_latest,
    merge_by_sum,
)

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"

_TOTALS_SCHEMA = "dex_name string, usage_count bigint, total_weight bigint, first_seen date, chain_id string"
_WINDOWS_SCHEMA = "chain_id string, window_start timestamp, dex_name string, usage_count bigint, total_weight bigint"
_OBSERVED_VENUES_SCHEMA = (
    "chain_id string, dex_name string, first_bucket string, usage_count bigint"
)


class RunningTotals(MicroBatchJob):
    """Maintains an all-time totals table: the opening totals plus every leg processed so far."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        swap_filter: SwapFilter,
        opening_totals: DataFrame,
    ):
        super().__init__(spark, location)
        self.swap_filter = swap_filter
        self.opening_totals = opening_totals

    def prepare(self, stream: DataFrame) -> DataFrame:
        legs = swap_legs(self.swap_filter.apply(stream))
        return legs.groupBy(*VENUE_KEY).agg(
            *additive_aggregates(), F.min("date").alias("first_seen")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        totals = (
            batch.unionByName(self.opening_totals.select(*batch.columns))
            .groupBy(*VENUE_KEY)
            .agg(
                F.sum("usage_count").alias("usage_count"),
                F.sum("total_weight").alias("total_weight"),
                F.min("first_seen").alias("first_seen"),
            )
        )
        replace_partitions(
            create_rebalanced_writer(totals, CHAIN_KEY), self.folder.join("totals")
        )

    def leaderboard(self) -> DataFrame:
        """Return the current totals with each venue's rank on its chain."""
        totals = self.opening_totals
        if self.folder.exists("totals"):
            totals = self.spark.read.schema(_TOTALS_SCHEMA).parquet(
                self.folder.join("totals")
            )
        return rank_venues(
            totals.select(*VENUE_KEY, "usage_count", "total_weight", "first_seen"),
            CHAIN_KEY,
        )


class SlidingVenueUsage(MicroBatchJob):
    """Tracks each venue's usage in one-hour windows of block time that slide every 15 minutes.

    Each batch writes partial aggregates, partitioned by window start date. Windows are not held in streaming state,
    and late swaps are never dropped.
    """

    def __init__(self, spark: SparkSession, location: str, swap_filter: SwapFilter):
        super().__init__(spark, location)
        self.swap_filter = swap_filter
        merge_key = ["window_start", "dex_name"]
        merge_fn = merge_by_sum(
            ["chain_id", "date", *merge_key], ["usage_count", "total_weight"]
        )
        self._windows = BatchTable(
            spark,
            self.folder.join("windows"),
            f"{_WINDOWS_SCHEMA}, date date",
            merge=merge_fn,
            merge_key=merge_key,
        )
        self.tables = [self._windows]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return swap_legs(
            get_swaps_with_block_time(self.swap_filter.apply(stream))
        ).select(*VENUE_KEY, "time", "weight")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        usage = batch.groupBy(
            *VENUE_KEY, window("time", WINDOW_LENGTH, WINDOW_SLIDE)
        ).agg(*additive_aggregates())
        window_cols = {
            "window_start": col("window.start"),
            "date": utc_date("window.start"),
        }
        self._windows.write(usage.withColumns(window_cols).drop("window"), batch_id)

    def windows(self, chain_days: Iterable[ChainDay] | None = None) -> DataFrame:
        """Return current usage for windows that start on `chain_days` (default: all), including open windows."""
        return self._windows.merged(chain_days).drop("date")


class NewVenueAlerts(MicroBatchJob):
    """Writes one alert for each venue that appears in a route but is not in `known_venues` for that chain."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        swap_filter: SwapFilter,
        known_venues: DataFrame,
    ):
        super().__init__(spark, location)
        self.swap_filter = swap_filter
        self.known_venues = known_venues
        merge_fn = merge_by_latest(VENUE_KEY, ["first_bucket", "usage_count"])
        self._sightings = BatchTable(
            spark,
            self.folder.join("sightings"),
            _OBSERVED_VENUES_SCHEMA,
            CHAIN_KEY,
            merge_fn,
        )
        self._alerts = BatchTable(
            spark,
            self.folder.join("alerts"),
            f"{_OBSERVED_VENUES_SCHEMA}, alerted_at timestamp",
            CHAIN_KEY,
        )
        self.tables = [self._sightings, self._alerts]

    def prepare(self, stream: DataFrame) -> DataFrame:
        legs = swap_legs(self.swap_filter.apply(stream))
        venues = legs.groupBy(*VENUE_KEY).agg(
            expr("min(struct(date, hour)) AS first"), expr("count(*) AS usage_count")
        )
        return venues.select(
            *VENUE_KEY,
            hour_label("first.date", "first.hour").alias("first_bucket"),
            "usage_count",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        unknown_venues = materialize(
            batch.join(self.known_venues, list(VENUE_KEY), "anti")
        )
        self._sightings.write(unknown_venues, batch_id)
        new_alerts = unknown_venues.join(
            filter_prior_batches(self._alerts.read(), batch_id), list(VENUE_KEY), "anti"
        )
        self._alerts.write(
            new_alerts.withColumn("alerted_at", current_timestamp()), batch_id
        )

    def alerts(self) -> DataFrame:
        """Return all alerts, each with the metrics and `batch_id` of the batch that raised it."""
        return self._alerts.read()

    def new_venues(self) -> DataFrame:
        """Return each unknown venue with its earliest hour bucket and cumulative leg count."""
        return self._sightings.merged()
