"""Gap-based sessionization of each order's swaps.

A span has `session_start`, `session_end` and `swap_count`, and contains no inactivity gap long enough to
end a session. Merging spans is associative, so existing sessions can be merged with late-arriving ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from routelens.functions.times import MINUTE, floor_time, seconds_between
from routelens.operators.rollups import get_swaps_with_block_time
from routelens.schemas import ORDER_KEY

SESSION_GAP = 30 * MINUTE


def build_activity_spans(swaps: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Aggregate swaps into one span per order and time bucket of `gap_seconds`.

    Swaps in the same bucket always belong to the same session. Pre-aggregating them reduces even a
    high-volume bot order to one row per bucket before the per-order sort.
    """
    timed_swaps = get_swaps_with_block_time(swaps.filter("order_id IS NOT NULL"))
    spans = timed_swaps.groupBy(
        *ORDER_KEY, floor_time("time", gap_seconds).alias("slot")
    ).agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        count("*").alias("swap_count"),
    )
    return spans.drop("slot")


def merge_spans(
    spans: DataFrame,
    gap_seconds: int = SESSION_GAP,
    key_columns: Sequence[str] = ORDER_KEY,
) -> DataFrame:
    """Merge spans at most `gap_seconds` apart into sessions, grouped by `key_columns` (the order by default)."""
    window = Window.partitionBy(*key_columns).orderBy("session_start")
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens_session", seconds_between(latest_end, "session_start") > gap_seconds
    )
    numbered = flagged.withColumn("session_no", count_if("opens_session").over(window))
    sessions = numbered.groupBy(*key_columns, "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("swap_count").alias("swap_count"),
    )
    return sessions.drop("session_no")
