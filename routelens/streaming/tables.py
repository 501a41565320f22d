"""Tables with idempotent batch writes: each batch has its own folders, which it overwrites when replayed."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from routelens.days import ChainDay, group_days_by_chain
from routelens.files import Folder, TempFolder
from routelens.plans.parameters import create_parameter_df
from routelens.plans.sizing import repartition_by_range
from routelens.plans.writing import (
    COMPRESSION_OPTIONS,
    create_prepartitioned_writer,
    replace_partitions,
)
from routelens.schemas import CHAIN_DAY_KEY
from routelens.sources.partitions import build_day_globs

_STATE_FILE = "_state.json"

# Partition folders use aliases so that the data files retain all columns and can be read at any directory depth.
_PARTITION_ALIASES = {"chain_id": "chain", "date": "day", "batch_id": "batch"}


class CompactionResult(NamedTuple):
    """A table's folder and file counts before and after compaction."""

    table: str
    folders_before: int
    files_before: int
    folders_after: int
    files_after: int

    def __str__(self) -> str:
        return "{}: {} folders and {} files before, {} and {} after".format(*self)


class BatchTable:
    """A Parquet table with a folder per partition and a subfolder per batch written since the last compaction.

    `merge` reduces rows from many batches to a smaller, equivalent set without moving rows between partitions. If it
    only merges rows with equal `merge_key` columns, compaction uses a single shuffle for both the merge and the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partitions: Sequence[str] = CHAIN_DAY_KEY,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        merge_key: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._schema = f"{schema}, batch_id bigint"
        self._partitions = partitions
        self._merge = merge
        self._merge_key = merge_key
        self._any_partition = "/".join(
            f"{_PARTITION_ALIASES[column]}=*" for column in partitions
        )

    def write(self, df: DataFrame, batch_id: int, laid_out: bool = False) -> None:
        """Write a batch, unless it has already been compacted.

        Set `laid_out` to skip the shuffle when `df` is already distributed by the partition columns.
        """
        state = self._finish_compaction()
        if batch_id > state.get("compacted", -1):
            df = df if laid_out else df.hint("rebalance", *self._partitions)
            self._replace(
                df.withColumn("batch_id", lit(batch_id).cast("bigint")),
                self._folder,
                "batch_id",
            )
            self._folder.replace_json(_STATE_FILE, {**state, "written": batch_id})

    def read(self) -> DataFrame:
        """Read the rows of all batches, including their `batch_id`."""
        return self._read([self._any_partition])

    def read_chain_days(self, chain_days: Iterable[ChainDay]) -> DataFrame:
        """Read the given chain-days without listing files in other partitions."""
        return self._read(
            build_day_globs(
                self._folder, "chain", group_days_by_chain(chain_days), "day"
            )
            if self.exists()
            else []
        )

    def merged(self, chain_days: Iterable[ChainDay] | None = None) -> DataFrame:
        """Return rows merged across all batches, optionally restricted to `chain_days`."""
        return self._merge(
            self.read() if chain_days is None else self.read_chain_days(chain_days)
        ).drop("batch_id")

    def exists(self) -> bool:
        return self._folder.exists()

    def compact(self) -> CompactionResult:
        """Overwrite each partition that has batch folders with its merged rows. Must not run while the stream writes.

        Merged rows are first written to a staging folder and verified by checksum. From then until the overwrite
        completes, reads use the staged partitions, so the table stays consistent if compaction is interrupted.
        """
        if not self.exists():
            return CompactionResult(self._folder.path, 0, 0, 0, 0)
        counts_before = self._folder.count_entries()
        state = self._finish_compaction()
        if partitions := self._fully_written_partitions(state.get("written", -1)):
            staging_name = f"_merged-{uuid.uuid4().hex}"
            staging = TempFolder(
                self._spark, self._folder.join(staging_name), until_exit=False
            )
            try:
                merged = self._merge_and_lay_out(partitions)
                expected = Observation()
                self._replace(merged.observe(expected, *_checksum(merged)), staging)
                if (
                    self._load(map(staging.join, partitions))
                    .agg(*_checksum(merged))
                    .first()
                    .asDict()
                    != expected.get
                ):
                    raise RuntimeError(
                        f"the merged rows of {self._folder.path} differ from the table's"
                    )
            except Exception:
                staging.discard()
                raise
            self._folder.replace_json(
                _STATE_FILE,
                {**state, "compacted": state["written"], "aside": staging_name},
            )
            self._finish_compaction()
            staging.discard()
        return CompactionResult(
            self._folder.path, *counts_before, *self._folder.count_entries()
        )

    def _merge_and_lay_out(self, partitions: Iterable[str]) -> DataFrame:
        df = self._load(map(self._folder.join, partitions))
        if self._merge_key:
            return self._merge(
                repartition_by_range(
                    df, [*self._partitions, *self._merge_key], df.count()
                )
            )
        return self._merge(df).hint("rebalance", *self._partitions)

    def _fully_written_partitions(self, last_written_id: int) -> list[str]:
        """Return the partitions with batch folders, excluding any that contain a partially written batch."""
        batches_by_partition = defaultdict(list)
        for folder in self._folder.glob(f"{self._any_partition}/batch=*"):
            partition, _, batch_id = folder.rpartition("/batch=")
            batches_by_partition[partition].append(int(batch_id))
        return [
            partition
            for partition, batch_ids in batches_by_partition.items()
            if max(batch_ids) <= last_written_id
        ]

    def _finish_compaction(self) -> dict:
        """Commit any staged compaction output to the table and return the table's state."""
        state = self._folder.read_json(_STATE_FILE)
        if staging_name := state.pop("aside", None):
            self._replace(
                self._load([self._folder.join(f"{staging_name}/chain=*")]), self._folder
            )
            self._folder.replace_json(_STATE_FILE, state)
        return state

    def _read(self, patterns: Sequence[str]) -> DataFrame:
        staging_name = self._folder.read_json(_STATE_FILE).get("aside")
        if not staging_name:
            return self._load(
                self._folder.join(pattern)
                for pattern in patterns
                if self._folder.has_match(pattern)
            )
        folders = {
            folder.removeprefix(prefix): folder
            for prefix in ("", f"{staging_name}/")
            for pattern in patterns
            for folder in self._folder.glob(prefix + pattern)
        }
        return self._load(map(self._folder.join, folders.values()))

    def _load(self, paths: Iterable[str]) -> DataFrame:
        if paths := list(paths):
            return self._spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_parameter_df(self._spark, [], self._schema)

    def _replace(self, df: DataFrame, folder: Folder, *subpartitions: str) -> None:
        partition_cols = {
            _PARTITION_ALIASES[column]: col(column)
            for column in (*self._partitions, *subpartitions)
        }
        replace_partitions(
            create_prepartitioned_writer(
                df.withColumns(partition_cols), list(partition_cols)
            ).options(**COMPRESSION_OPTIONS),
            folder.path,
        )


def merge_by_sum(
    key_cols: Sequence[str], value_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a `merge` function that sums each key's values across batches."""
    aggregates = [
        *(f"sum({column}) AS {column}" for column in value_cols),
        "max(batch_id) AS batch_id",
    ]
    return lambda df: df.groupBy(*key_cols).agg(*map(expr, aggregates))


def merge_by_latest(
    key_cols: Sequence[str], value_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a `merge` function that keeps each key's values from its latest batch."""
    aggregates = [
        f"max_by({column}, batch_id) AS {column}"
        for column in (*value_cols, "batch_id")
    ]
    return lambda df: df.groupBy(*key_cols).agg(*map(expr, aggregates))


def filter_prior_batches(df: DataFrame, batch_id: int) -> DataFrame:
    """Return rows from earlier batches, excluding any output from a failed attempt at this batch."""
    return df.filter(col("batch_id") < batch_id)


def _checksum(df: DataFrame) -> list[Column]:
    return [
        count("*").alias("rows"),
        F.sum(xxhash64(*df.columns).cast("decimal(38, 0)")).alias("hashes"),
    ]
