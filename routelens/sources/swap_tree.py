"""Raw swap sources, partitioned as chain=C/date=YYYY-MM-DD/hour=H."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import or_
from posixpath import basename, dirname
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    substr,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader

from routelens.days import ChainDay, group_days_by_chain, days_in_time_range
from routelens.files import Folder
from routelens.functions.paths import (
    decode_uri_chain,
    parse_partition_values,
    is_data_file,
)
from routelens.functions.times import format_utc_timestamp
from routelens.plans.columns import union_by_name
from routelens.plans.parameters import create_parameter_df
from routelens.plans.writing import create_rebalanced_writer
from routelens.schemas import DATASET_TABLES, SWAP_DEDUP_KEY, UPSTREAM_FIELDS
from routelens.session import configure
from routelens.sources.feed import parse_feed_swaps, to_single_line
from routelens.sources.partitions import (
    PartitionSelection,
    list_chain_partitions,
    build_day_globs,
)

PARTITION_COLUMNS = ("chain", "date", "hour")

# Spark types of the non-string upstream fields, keyed by the date they take effect.
FieldTypes = Mapping[dt.date, Mapping[str, str]]

# Directory where a streaming file sink records its committed files.
_STREAM_MANIFEST = "_spark_metadata"

# Fallback file ID for swaps without one. File listings use the same expression, so the IDs match.
_FILE_ID = "xxhash64(_metadata.file_path)"


class SwapTree(ABC):
    """A partitioned swap source. Reads list only the date partitions they need, so cost doesn't grow with history.

    Batch reads, streams and file checks all filter on `is_data_file`. Spark pushes file path predicates down to the
    file listing, so other files are never opened, regardless of name or depth.
    """

    file_format: ClassVar[str]
    extensions: ClassVar[Sequence[str]]
    file_options: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Folder(spark, root)

    def chains(self) -> list[str]:
        """List the chains that have a partition directory."""
        return sorted(list_chain_partitions(self.root, "chain"))

    def read(
        self, chains: Iterable[str] | None = None, days: Sequence[dt.date] | None = None
    ) -> DataFrame:
        """Read swaps for the given chains and days; None means all. Missing partitions yield no rows."""
        return self._read(
            dict.fromkeys(self.chains() if chains is None else chains, days)
        )

    def read_between(
        self, start: str, end: str, chains: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the full days between two 'YYYY-MM-DD HH:MM:SS' timestamps, inclusive."""
        return self.read(chains, days_in_time_range(start, end))

    def read_chain_days(self, chain_days: Iterable[ChainDay]) -> DataFrame:
        """Read exactly the given chain-days. The days may differ per chain."""
        return self._read(group_days_by_chain(chain_days))

    def create_view(self, name: str, chains: Iterable[str] | None = None) -> DataFrame:
        """Register the chains' swaps as the temporary view `name`."""
        self.read(chains).createOrReplaceTempView(name)
        return self.spark.table(name)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the swaps in all existing and newly arriving files."""

        def create_reader() -> DataStreamReader:
            # By default, Spark skips files modified more than a week before the newest one.
            reader = self.spark.readStream.option("maxFileAge", "36500d")
            return (
                reader.option("maxFilesPerTrigger", max_files_per_batch)
                if max_files_per_batch
                else reader
            )

        return self._swaps(
            partial(
                self._scan,
                create_reader,
                self._sink() or self.root.join("chain=*/date=*"),
            )
        )

    def has_files(self, chain_days: Iterable[ChainDay]) -> bool:
        """Return whether any of the chain-days has a data file."""
        return (
            not self.listing(chain_days)
            .filter(is_data_file(col("path"), self.extensions))
            .isEmpty()
        )

    def listing(self, chain_days: Iterable[ChainDay] | None = None) -> DataFrame:
        """List the files of the given chain-days (default: all) as a `source_files` table, without opening them."""
        paths = self._paths(
            dict.fromkeys(self.chains())
            if chain_days is None
            else group_days_by_chain(chain_days)
        )
        if not paths:
            return create_parameter_df(self.spark, [], DATASET_TABLES["source_files"])
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return files_df.select(
            expr(_FILE_ID).alias("file_id"),
            self._split_at_root(col("path"))[1].alias("path"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the source. Chain, date and hour are stored only in the partition paths."""
        writer = create_rebalanced_writer(self.to_files(df), PARTITION_COLUMNS)
        writer.format(self.file_format).options(**self.file_options).mode(
            "append"
        ).save(self.root.path)

    @staticmethod
    @abstractmethod
    def to_files(df: DataFrame) -> DataFrame:
        """Map columns to the field and partition names used on disk."""

    @abstractmethod
    def _swaps(self, scan: Callable[[str], DataFrame]) -> DataFrame:
        """Load swaps using `scan`, which reads the data files with a given schema."""

    def _read(self, selection: PartitionSelection) -> DataFrame:
        if sink_path := self._sink():
            conditions = (
                (col("chain_id") == chain)
                & (lit(True) if days is None else col("date").isin(list(days)))
                for chain, days in selection.items()
            )
            committed_df = self._swaps(
                partial(self._scan, lambda: self.spark.read, sink_path)
            )
            return committed_df.filter(reduce(or_, conditions, lit(False)))
        if paths := self._paths(selection):
            return self._swaps(partial(self._scan, lambda: self.spark.read, paths))
        return create_parameter_df(
            self.spark, [], DATASET_TABLES["swaps"]
        ).withColumnRenamed("chain", "chain_id")

    def _scan(
        self,
        create_reader: Callable[[], DataFrameReader | DataStreamReader],
        paths: str | list[str],
        schema: str,
    ) -> DataFrame:
        """Scan the data files, always failing on corrupt ones so a partially read day can't be logged as a success."""
        options = {
            "recursiveFileLookup": True,
            "ignoreCorruptFiles": False,
            **self.file_options,
        }
        raw_df = create_reader().load(paths, self.file_format, schema, **options)
        root, path = self._split_at_root(col("_metadata.file_path"))
        if self._sink() not in (None, self.root.path):
            raw_df = raw_df.filter(root.endswith(f"/{basename(self.root.path)}"))
        chain, date, hour = parse_partition_values(path).values()
        path_columns = {
            "chain_id": decode_uri_chain(chain),
            "date": date,
            "hour": hour,
            "own_file_id": expr(_FILE_ID),
        }
        return raw_df.filter(is_data_file(path, self.extensions)).withColumns(
            path_columns
        )

    def _split_at_root(self, path: Column) -> tuple[Column, Column]:
        root = substring_index(path, "/chain=", self.root.path.count("/chain=") + 1)
        return root, substr(path, length(root) + 2)

    def _sink(self) -> str | None:
        """Return the path of the file sink writing this source, if any. Its manifest excludes failed tasks' files."""
        candidates = [
            self.root.path,
            *([dirname(self.root.path)] if "=" in basename(self.root.path) else []),
        ]
        return next(
            (
                path
                for path in candidates
                if Folder(self.spark, path).exists(_STREAM_MANIFEST)
            ),
            None,
        )

    def _paths(self, selection: PartitionSelection) -> list[str]:
        patterns = build_day_globs(self.root, "chain", selection)
        return [
            self.root.join(pattern)
            for pattern in patterns
            if self.root.has_match(pattern)
        ]


class ParquetTree(SwapTree):
    """A Parquet source with the upstream field names and an optional `file_id` column.

    Fields are strings unless overridden in `field_types`, e.g. {date: {"orderId": "bigint", "BlockTime": "timestamp"}}.
    They are always converted to strings on read: numbers in decimal and timestamps in UTC.
    """

    file_format = "parquet"
    extensions = ("parquet",)
    # Requests compress well but are expensive to parse. Small row groups let Spark split a busy hour's file across tasks.
    file_options: ClassVar = {"parquet.block.row.count.limit": "100000"}

    def __init__(
        self, spark: SparkSession, root: str, field_types: FieldTypes | None = None
    ):
        super().__init__(spark, root)
        self.field_types = {dt.date.min: {}, **(field_types or {})}
        if unknown_fields := {
            field for types in self.field_types.values() for field in types
        } - set(UPSTREAM_FIELDS):
            raise ValueError(
                f"the source has no fields called {', '.join(sorted(unknown_fields))}"
            )

    @staticmethod
    def to_files(df: DataFrame) -> DataFrame:
        upstream_names = {column: field for field, column in UPSTREAM_FIELDS.items()}
        return df.withColumnsRenamed({"chain_id": "chain", **upstream_names})

    def _swaps(self, scan: Callable[[str], DataFrame]) -> DataFrame:
        def read_date_range(start: dt.date, end: dt.date | None) -> DataFrame:
            types = {
                **dict.fromkeys(UPSTREAM_FIELDS, "string"),
                **self.field_types[start],
                "file_id": "bigint",
            }
            raw_df = scan(
                ", ".join(f"{field} {data_type}" for field, data_type in types.items())
            )
            raw_df = (
                raw_df if start == dt.date.min else raw_df.filter(col("date") >= start)
            )
            raw_df = raw_df if end is None else raw_df.filter(col("date") < end)
            string_columns = (
                (
                    format_utc_timestamp(field)
                    if types[field].lower() == "timestamp"
                    else col(field).cast("string")
                ).alias(column)
                for field, column in UPSTREAM_FIELDS.items()
            )
            file_id = coalesce("file_id", "own_file_id").alias("file_id")
            return raw_df.select("chain_id", "date", "hour", *string_columns, file_id)

        return union_by_name(
            read_date_range(*bounds)
            for bounds in pairwise([*sorted(self.field_types), None])
        )


class JsonTree(SwapTree):
    """A newline-delimited JSON source. Reads return parsed swaps; `append` expects raw text in a `line` column."""

    file_format = "text"
    extensions = ("json", "jsonl", "ndjson", "txt")
    file_options: ClassVar = {"lineSep": "\n"}

    @staticmethod
    def to_files(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("chain_id", "chain").select(
            *PARTITION_COLUMNS, to_single_line("line")
        )

    def _swaps(self, scan: Callable[[str], DataFrame]) -> DataFrame:
        return parse_feed_swaps(scan("line string")).select(
            *SWAP_DEDUP_KEY, col("own_file_id").alias("file_id")
        )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources without deduplicating, adding each row's source name in a `source` column."""
    if not sources:
        raise ValueError("at least one source is needed")
    return union_by_name(
        swaps_df.withColumn("source", lit(name)) for name, swaps_df in sources.items()
    )
