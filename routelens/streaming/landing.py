"""Streaming jobs that land, validate and deduplicate incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr
from pyspark.sql.streaming import DataStreamWriter

from routelens.functions.text import fingerprint
from routelens.plans.parameters import count_by_chain_day
from routelens.schemas import CHAIN_DAY_KEY, PARTITION_SCHEMA, SWAP_DEDUP_KEY
from routelens.sources.feed import parse_and_validate_lines
from routelens.sources.swap_tree import PARTITION_COLUMNS, ParquetTree
from routelens.streaming.job import MicroBatchJob, StreamJob
from routelens.streaming.tables import BatchTable, filter_prior_batches

_REJECTED_LINES_SCHEMA = (
    f"line_id bigint, line string, outcome string, {PARTITION_SCHEMA}"
)
_CLEAN_SWAPS_SCHEMA = (
    "hour int, order_id string, input_token string, output_token string, request string, block_time string, "
    "fingerprint binary, chain_id string, date date"
)


class FeedLanding(StreamJob):
    """Lands JSON lines as a partitioned Parquet source and quarantines lines that aren't valid swaps.

    Each line is parsed once, in the task that reads it. Landed and quarantined rows are two partitions of one file
    sink, whose manifest guarantees that every line appears exactly once in one of them.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._sink = self.folder.join("lines")
        self.tree = ParquetTree(spark, f"{self._sink}/outcome=landed")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_and_validate_lines(stream_df).withColumn(
            "outcome", expr("if(accepted, 'landed', 'quarantined')")
        )
        output_df = self.tree.to_files(parsed_df.drop("accepted")).hint(
            "rebalance", "outcome", *PARTITION_COLUMNS
        )
        return (
            output_df.writeStream.partitionBy("outcome", *PARTITION_COLUMNS)
            .format("parquet")
            .option("path", self._sink)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines."""
        rejected_df = (
            self.spark.read.schema(_REJECTED_LINES_SCHEMA)
            .parquet(self._sink)
            .filter("outcome = 'quarantined'")
        )
        return rejected_df.selectExpr(
            "line_id", "coalesce(chain, '') AS chain_id", "date", "hour", "line"
        )

    def summary(self) -> DataFrame:
        """Count landed lines, rejected lines, requests and distinct orders per chain-day in the written tables."""
        landed_df = self.tree.read().selectExpr(
            *CHAIN_DAY_KEY, "order_id", "request", "1 AS landed"
        )
        lines_df = landed_df.unionByName(
            self.quarantine().selectExpr(*CHAIN_DAY_KEY, "1 AS rejected"),
            allowMissingColumns=True,
        )
        return lines_df.groupBy(*CHAIN_DAY_KEY).agg(
            count("landed").alias("landed"),
            count("rejected").alias("rejected"),
            count("request").alias("with_request"),
            count_distinct("order_id").alias("unique_orders"),
        )


class SwapDeduplication(MicroBatchJob):
    """Appends the first occurrence of each swap to a clean table, dropping duplicates no matter how late they arrive.

    The clean table is the job's only state, so there is no unbounded state store. Duplicates share a
    chain-day, so each batch is anti-joined only against the fingerprints of its own chain-days. Duplicates
    within a batch are combined map-side before the shuffle.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._clean = BatchTable(spark, self.folder.join("swaps"), _CLEAN_SWAPS_SCHEMA)
        self.tables = [self._clean]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SWAP_DEDUP_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_by_chain_day(batch_df)
        known_df = filter_prior_batches(
            self._clean.read_chain_days(batch_counts), batch_id
        ).select("fingerprint")
        deduped_df = batch_df.withColumn(
            "fingerprint", fingerprint(*SWAP_DEDUP_KEY)
        ).dropDuplicates(["fingerprint"])
        self._clean.write(deduped_df.join(known_df, "fingerprint", "anti"), batch_id)

    def swaps(self) -> DataFrame:
        """Return all deduplicated swaps written so far."""
        return self._clean.read().select(*SWAP_DEDUP_KEY)
