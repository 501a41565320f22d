"""Incrementally update the store as new files arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from routelens.days import ChainDay, utc_now
from routelens.jobs.load import log_attempts, write_rollups
from routelens.operators.legs import SwapFilter, swap_legs
from routelens.operators.rollups import (
    additive_aggregates,
    aggregate_hourly_and_daily_usage,
)
from routelens.plans.columns import union_by_name
from routelens.plans.parameters import count_by_chain_day, within_chain_days
from routelens.plans.scratch import materialize
from routelens.plans.sizing import repartition_by_range
from routelens.schemas import MEASURES, VENUE_DAY_KEY, VENUE_HOUR_KEY
from routelens.store import Store
from routelens.streaming.job import MicroBatchJob
from routelens.streaming.tables import BatchTable, filter_prior_batches, merge_by_sum

_VENUE_HOUR_SCHEMA = "chain_id string, date date, hour int, dex_name string"
_INCREMENTS_SCHEMA = f"{_VENUE_HOUR_SCHEMA}, usage_count bigint, total_weight bigint, unique_orders bigint"
_ORDERS_SCHEMA = f"{_VENUE_HOUR_SCHEMA}, order_id string, new_to_day boolean"
_DAY_ORDER_KEY = [*VENUE_DAY_KEY, "order_id"]

# Prefilter a chain-day's known orders before the shuffle if they outnumber its batch rows by more than this factor.
_PREFILTER_RATIO = 3


class IncrementalIngest(MicroBatchJob):
    """Updates the hourly, daily, totals and log tables after each micro-batch of swaps.

    Each batch's orders are deduplicated against those already seen for the same venue and day, so only new orders
    increment the hourly and daily counts. The store holds the sums of these increments: a file that arrives days late
    updates its own chain-day, and earlier swaps are never parsed or aggregated again. The stream must contain all swaps
    for the chain-days it affects, because their partitions are overwritten.
    """

    def __init__(
        self, spark: SparkSession, location: str, store: Store, swap_filter: SwapFilter
    ):
        super().__init__(spark, location)
        self.store = store
        self.swap_filter = swap_filter
        sum_measures = merge_by_sum(VENUE_HOUR_KEY, MEASURES)
        self._additions = BatchTable(
            spark,
            self.folder.join("additions"),
            _INCREMENTS_SCHEMA,
            merge=sum_measures,
            merge_key=["dex_name"],
        )
        self._orders = BatchTable(spark, self.folder.join("orders"), _ORDERS_SCHEMA)
        self.tables = [self._additions, self._orders]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return swap_legs(self.swap_filter.apply(stream_df)).select(
            *VENUE_HOUR_KEY, "order_id", "weight"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = utc_now()
        incoming_df = materialize(
            batch_df.groupBy(*VENUE_HOUR_KEY, "order_id").agg(*additive_aggregates())
        )
        batch_counts = count_by_chain_day(incoming_df)
        if not batch_counts:
            return

        self._orders.write(
            self._new_orders(incoming_df, batch_counts, batch_id),
            batch_id,
            laid_out=True,
        )
        new_orders_df = self._orders.read_chain_days(batch_counts).filter(
            col("batch_id") == batch_id
        )
        increments_df = aggregate_hourly_and_daily_usage(
            union_by_name([incoming_df, new_orders_df]),
            [
                F.sum("usage_count").alias("usage_count"),
                F.sum("total_weight").alias("total_weight"),
                expr(
                    "if(hour IS NULL, count_if(new_to_day), count(new_to_day)) AS unique_orders"
                ),
            ],
        )
        self._additions.write(increments_df, batch_id)

        record_counts = write_rollups(
            self.store, materialize(self._additions.merged(batch_counts))
        )
        self.store.refresh_totals(list(record_counts))
        log_attempts(
            self.store, list(batch_counts), start_time, record_counts, errors={}
        )

    def _new_orders(
        self,
        incoming_df: DataFrame,
        batch_counts: Mapping[ChainDay, int],
        batch_id: int,
    ) -> DataFrame:
        """Return orders not yet seen for their venue and hour. Each order new to the day has `new_to_day` on one row."""
        known_df = filter_prior_batches(
            self._orders.read_chain_days(batch_counts), batch_id
        )
        known_counts = count_by_chain_day(known_df)
        prefilter_days = {
            day
            for day, count in batch_counts.items()
            if known_counts.get(day, 0) > _PREFILTER_RATIO * count
        }
        if prefilter_days:
            needs_filter = within_chain_days(prefilter_days)
            keys_df = materialize(
                incoming_df.filter(needs_filter).select(*_DAY_ORDER_KEY)
            )
            known_df = known_df.filter(~needs_filter).unionByName(
                known_df.filter(needs_filter).join(keys_df, _DAY_ORDER_KEY, "semi")
            )
        row_count = sum(
            count + min(known_counts.get(day, 0), _PREFILTER_RATIO * count)
            for day, count in batch_counts.items()
        )

        combined_df = known_df.select(
            *_DAY_ORDER_KEY, "hour", lit(True).alias("known")
        ).unionByName(
            incoming_df.filter("order_id IS NOT NULL").select(
                *_DAY_ORDER_KEY, "hour", lit(False).alias("known")
            )
        )
        combined_df = repartition_by_range(combined_df, _DAY_ORDER_KEY, row_count)
        order_hours_df = combined_df.groupBy(*_DAY_ORDER_KEY, "hour").agg(
            expr("any(known) AS known")
        )
        known_first_window = Window.partitionBy(*_DAY_ORDER_KEY).orderBy(
            desc("known"), "hour"
        )
        flagged_df = order_hours_df.withColumn(
            "new_to_day", row_number().over(known_first_window) == 1
        )
        return flagged_df.filter("NOT known").drop("known")
