"""Spark session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults for sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk, as it grows with the number of venues.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rollups are small but span many partition directories, so even small writes benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Parsing a file costs far more than opening it. With the 4 MB default, the many small files of low-volume
    # hours would be spread across tasks while a peak hour's few large files were packed into a single task.
    "spark.sql.files.openCostInBytes": "128k",
    # By default, a task with more than 128 venues falls back to sorting all its legs to build the sketches.
    # Most venues are rare and have tiny sketches, so many of them fit in memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a UTC session. Set master, memory and shuffle partitions through `settings` or spark-submit."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName("routelens")
        .config(map=merged_settings)
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, keeping the last value. This is the only setting required for correct results."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
