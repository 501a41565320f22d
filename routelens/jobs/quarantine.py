"""Quarantine malformed requests for inspection. Loads skip them, so they would otherwise go unnoticed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from routelens.days import ChainDay, group_days_by_chain
from routelens.files import Folder
from routelens.operators.swap_audits import bad_requests
from routelens.plans.parameters import count_by_chain_day
from routelens.plans.scratch import materialize, scratch_scope
from routelens.plans.writing import create_rebalanced_writer, replace_partitions
from routelens.schemas import CHAIN_DAY_KEY
from routelens.sources.partitions import truncate_partitions, list_chain_day_partitions

logger = logging.getLogger(__name__)

_SCHEMA = "hour int, order_id string, file_id bigint, request string, reason string, chain_id string, date date"


class Quarantine:
    """A table of swaps with bad requests, partitioned by chain-day."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def screen(self, swaps: DataFrame) -> dict[ChainDay, int]:
        """Quarantine bad requests and return their counts. Overwrites every chain-day partition present in `swaps`."""
        input_days = count_by_chain_day(swaps)
        root = Folder(self.spark, self.location)
        with scratch_scope(self.spark):
            invalid_swaps = materialize(bad_requests(swaps))
            counts = count_by_chain_day(invalid_swaps)
            replace_partitions(
                create_rebalanced_writer(invalid_swaps, CHAIN_DAY_KEY), self.location
            )
            partitions = list_chain_day_partitions(
                root, group_days_by_chain(input_days)
            )
            truncate_partitions(
                invalid_swaps,
                root,
                [
                    partitions[day]
                    for day in input_days
                    if day in partitions and day not in counts
                ],
            )
        logger.info(
            "Set %d requests from %d chain-days aside",
            sum(counts.values()),
            len(counts),
        )
        return counts

    def read(self) -> DataFrame:
        """Return all rows. Spark reads an empty partition value as null; `chain_id` is never null, so restore it."""
        df = (
            self.spark.read.schema(_SCHEMA)
            .parquet(self.location)
            .fillna({"chain_id": ""})
        )
        return df.select(
            *CHAIN_DAY_KEY, "hour", "order_id", "file_id", "request", "reason"
        )
