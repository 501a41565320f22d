"""Queries that replay a table through the streaming jobs in batches, restarting the jobs between batches."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from routelens.functions.times import hour_start
from routelens.operators.dashboard import union_rollups
from routelens.plans.columns import union_by_name
from routelens.plans.concurrency import run_concurrently
from routelens.queries.inputs import create_output_folder, create_store, swap_filter
from routelens.schemas import MEASURES, ORDER_KEY
from routelens.sources.dataset import Dataset, open_dataset
from routelens.store import DAILY, ROLLUPS
from routelens.streaming.ingest import IncrementalIngest
from routelens.streaming.landing import FeedLanding, SwapDeduplication
from routelens.streaming.replay import replay, replay_concurrently
from routelens.streaming.sessions import OrderSessions
from routelens.streaming.venues import NewVenueAlerts, RunningTotals, SlidingVenueUsage

logger = logging.getLogger(__name__)


def stream_incremental_ingest(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Ingest swaps incrementally into a store and return its hourly, daily and totals rows."""
    data = open_dataset(spark, dataset)
    store = create_store(data)
    job = IncrementalIngest(
        spark, create_output_folder(data, "ingest"), store, swap_filter(data)
    )
    replay(job, data.table("swaps"), "file_id")
    rollups_df = union_rollups(*map(store.read, ROLLUPS))
    return rollups_df.select(
        "chain_id", "bucket", "dex_name", *MEASURES, col("percentage").cast("double")
    )


def stream_running_totals(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Add each incoming swap to the stored totals exactly once and return the all-time leaderboard."""
    data = open_dataset(spark, dataset)
    job = RunningTotals(
        spark,
        create_output_folder(data, "leaderboard"),
        swap_filter(data),
        data.table("stored_totals"),
    )
    replay(job, data.table("swaps"), "file_id")
    return job.leaderboard()


def stream_feed_landing(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Land the feed as Parquet and return accepted and rejected line counts per chain-day."""
    data = open_dataset(spark, dataset)
    job = FeedLanding(spark, create_output_folder(data, "landing"))
    replay(job, data.table("swap_feed"), "line_id")
    return job.summary()


def stream_sliding_venue_usage(
    spark: SparkSession, dataset: str | Dataset
) -> DataFrame:
    """Aggregate venue usage by block time in one-hour windows that slide every 15 minutes."""
    data = open_dataset(spark, dataset)
    job = SlidingVenueUsage(
        spark, create_output_folder(data, "windows"), swap_filter(data)
    )
    replay(job, data.table("swaps"), "file_id")
    return job.windows()


def stream_deduplicate_swaps(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Deduplicate the swap stream, regardless of how often or how far apart duplicates arrive."""
    data = open_dataset(spark, dataset)
    job = SwapDeduplication(spark, create_output_folder(data, "clean-swaps"))
    replay(job, data.table("swaps"), "file_id")
    return job.swaps()


def stream_order_sessions(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Sessionize each order's swaps, splitting on gaps of over 30 minutes, to reveal retries and bots."""
    data = open_dataset(spark, dataset)
    job = OrderSessions(spark, create_output_folder(data, "sessions"))
    replay(
        job, data.table("swaps").select(*ORDER_KEY, "block_time", "file_id"), "file_id"
    )
    return job.sessions()


def stream_new_venues(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return the venues that triggered an alert because they are missing from their chain's stored totals."""
    data = open_dataset(spark, dataset)
    job = NewVenueAlerts(
        spark,
        create_output_folder(data, "alerts"),
        swap_filter(data),
        data.table("stored_totals"),
    )
    replay(job, data.table("swaps"), "file_id")
    return job.new_venues()


def compact_stream_tables(
    spark: SparkSession, dataset: str | Dataset, deliveries: int = 6
) -> DataFrame:
    """Run three streams, compacting midway and at the end, and return their daily rows, windows and sessions."""
    data = open_dataset(spark, dataset)
    ingest_job = IncrementalIngest(
        spark,
        create_output_folder(data, "ingest"),
        create_store(data),
        swap_filter(data),
    )
    window_job = SlidingVenueUsage(
        spark, create_output_folder(data, "windows"), swap_filter(data)
    )
    session_job = OrderSessions(spark, create_output_folder(data, "sessions"))
    jobs = (ingest_job, window_job, session_job)

    def compact_tables() -> None:
        for compactions in run_concurrently(spark, [job.compact for job in jobs]):
            for compaction in compactions:
                logger.info("%s", compaction)

    replay_concurrently(
        jobs, data.table("swaps"), "file_id", deliveries, midway=compact_tables
    )
    compact_tables()
    results = {
        "daily": ingest_job.store.read(DAILY).withColumn(
            "start_time", hour_start("date", 0)
        ),
        "window": window_job.windows().withColumnRenamed("window_start", "start_time"),
        "session": session_job.sessions().withColumnRenamed(
            "session_start", "start_time"
        ),
    }
    return union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in results.items()
    ).selectExpr(
        "kind",
        "chain_id",
        "coalesce(dex_name, order_id) AS subject",
        "start_time",
        "session_end",
        "coalesce(usage_count, swap_count) AS item_count",
        "total_weight",
        "unique_orders",
    )
