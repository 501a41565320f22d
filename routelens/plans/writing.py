"""Data layout helpers for partitioned writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from routelens.files import NO_CHECKSUM_FILES

# Writer options for data that is mostly IDs and JSON, which is almost twice as large with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def create_rebalanced_writer(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that splits skewed partitions across tasks and coalesces small ones, based on size in bytes."""
    return create_prepartitioned_writer(
        df.hint("rebalance", *partition_cols), partition_cols
    )


def create_prepartitioned_writer(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that doesn't shuffle, for data already clustered by the partition columns."""
    return df.write.options(**NO_CHECKSUM_FILES).partitionBy(*partition_cols)


def replace_partitions(writer: DataFrameWriter, path: str) -> None:
    """Write Parquet, overwriting only the partitions that receive new rows, and only after all tasks succeed."""
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_table(writer: DataFrameWriter, path: str) -> None:
    """Overwrite an entire Parquet table. The table must have no concurrent readers."""
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned Parquet table in as few files as their size allows."""
    df.hint("rebalance").write.options(**NO_CHECKSUM_FILES).parquet(path, "append")
