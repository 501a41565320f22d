"""Streaming sessionization of swaps by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routelens.functions.times import utc_date
from routelens.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from routelens.schemas import ORDER_KEY
from routelens.streaming.job import MicroBatchJob
from routelens.streaming.tables import BatchTable

_SPANS_SCHEMA = "chain_id string, order_id string, date date, session_start timestamp, session_end timestamp, swap_count long"


class OrderSessions(MicroBatchJob):
    """Maintains sessions that end after `gap` seconds without a swap. A late swap can extend or merge them.

    Spark's built-in session windows would either drop late swaps or hold every session in state, and would sort a
    bot's swaps in one task. Merging spans is associative, so each batch writes its spans partitioned by day without
    reading earlier output. Compaction merges spans within each day, and the rest are merged on read.
    """

    def __init__(self, spark: SparkSession, location: str, gap: int = SESSION_GAP):
        super().__init__(spark, location)
        self.gap = gap
        self._spans = BatchTable(
            spark,
            self.folder.join("spans"),
            _SPANS_SCHEMA,
            merge=self._merge_within_days,
            merge_key=["order_id"],
        )
        self.tables = [self._spans]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*ORDER_KEY, "block_time")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._spans.write(
            build_activity_spans(batch, self.gap).withColumn(
                "date", utc_date("session_start")
            ),
            batch_id,
        )

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return merge_spans(self._spans.read(), self.gap)

    def _merge_within_days(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, self.gap, [*ORDER_KEY, "date"]).withColumn(
            "batch_id", lit(None).cast("bigint")
        )
