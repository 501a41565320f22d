"""Locate chain-day partitions directly by path.

Spark prunes partitions only after listing all of them, which gets slower as history grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from routelens.days import ChainDay, group_days_by_chain
from routelens.files import NO_CHECKSUM_FILES, Folder
from routelens.plans.parameters import create_parameter_df

# Maps each chain to its selected dates; None selects all dates.
PartitionSelection = Mapping[str, Sequence[dt.date] | None]

# Spark's placeholder in directory names for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_chain_partitions(root: Folder, chain_key: str) -> dict[str, str]:
    """Map each chain to its partition directory. Spark percent-encodes special characters in directory names."""
    if not root.exists():
        raise FileNotFoundError(f"there is no folder at {root.path}")
    chain_dirs = root.glob(f"{chain_key}=*")
    return {
        unquote(path.partition("=")[2]).replace(HIVE_DEFAULT_PARTITION, ""): path
        for path in chain_dirs
    }


def build_day_globs(
    root: Folder, chain_key: str, selection: PartitionSelection, date_key: str = "date"
) -> list[str]:
    """Build one glob per chain that matches its selected date partitions, skipping chains with no directory."""
    patterns = []
    for chain, chain_dir in list_chain_partitions(root, chain_key).items():
        if chain in selection:
            days = selection[chain]
            date_glob = (
                "*"
                if days is None
                else "{" + ",".join(sorted({day.isoformat() for day in days})) + "}"
            )
            patterns.append(f"{chain_dir}/{date_key}={date_glob}")
    return patterns


def read_chain_days(
    spark: SparkSession, location: str, schema: str, chain_days: Iterable[ChainDay]
) -> DataFrame:
    """Read the given chain-days from a Parquet table partitioned by `chain_id` and then `date`."""
    root = Folder(spark, location)
    patterns = build_day_globs(root, "chain_id", group_days_by_chain(chain_days))
    paths = [root.join(pattern) for pattern in patterns if root.has_match(pattern)]
    if not paths:
        return create_parameter_df(spark, [], schema)
    return spark.read.schema(schema).option("basePath", root.path).parquet(*paths)


def list_chain_day_partitions(
    root: Folder, chains: Iterable[str]
) -> dict[ChainDay, str]:
    """Map each existing chain-day of `chains` to its partition directory, without listing or opening data files."""
    chain_dirs = list_chain_partitions(root, "chain_id")
    return {
        ChainDay(dt.date.fromisoformat(date_dir.rpartition("=")[2]), chain): date_dir
        for chain in set(chains) & set(chain_dirs)
        for date_dir in root.glob(f"{chain_dirs[chain]}/date=*")
    }


def truncate_partitions(
    template_df: DataFrame, root: Folder, partition_dirs: Iterable[str]
) -> None:
    """Overwrite partitions with empty data, since a partitioned write leaves those with no new rows unchanged."""
    for path in partition_dirs:
        partition_keys = [segment.partition("=")[0] for segment in path.split("/")]
        template_df.drop(*partition_keys).limit(0).write.options(
            **NO_CHECKSUM_FILES
        ).parquet(root.join(path), "overwrite")
