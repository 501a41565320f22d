"""Partition counts that scale with the row count, keeping per-task memory bounded as the data grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Sorting or aggregating this many rows of keys and measures takes about 100 MB per task.
ROWS_PER_TASK = 400_000

_MIN_ROWS_PER_RANGE = 2_000


def choose_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within `ROWS_PER_TASK`."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / ROWS_PER_TASK),
    )


def repartition_by_range(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition `df` evenly by `key_cols`, given its approximate `row_count`.

    Neither grouping by the key nor a write partitioned by its leading columns then needs another shuffle:
    a large output partition spans adjacent tasks, and small ones share a task.
    """
    num_partitions = min(
        choose_num_partitions(df.sparkSession, row_count),
        row_count // _MIN_ROWS_PER_RANGE + 1,
    )
    return df.repartitionByRange(num_partitions, *key_cols)
