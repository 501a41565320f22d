"""Datasets: the named tables and settings used by the built-in queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from routelens.files import Folder
from routelens.plans.parameters import collect_parameters
from routelens.schemas import DATASET_TABLES
from routelens.session import configure


class Dataset(ABC):
    """A source of raw swaps, stored rollups, chains to process and tokens whose swaps are excluded."""

    chains: Sequence[str]
    excluded_tokens: Sequence[str]

    def __init__(self, spark: SparkSession):
        self.spark = configure(spark)

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return one of the `DATASET_TABLES`, with the chain column named `chain_id`."""


class FolderDataset(Dataset):
    """A dataset backed by a directory that stores each table as NAME.parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._folder = Folder(spark, folder)

    def table(self, name: str) -> DataFrame:
        return self._scan(name).withColumnRenamed("chain", "chain_id")

    @cached_property
    def chains(self) -> list[str]:
        return self._setting("chain_config", "chain_id")

    @cached_property
    def excluded_tokens(self) -> list[str]:
        return self._setting("excluded_tokens", "token")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(DATASET_TABLES[name]).parquet(
            self._folder.join(f"{name}.parquet")
        )

    def _setting(self, name: str, column: str) -> list[str]:
        return sorted(
            {
                row[column]
                for row in collect_parameters(self._scan(name), f"rows of {name}")
            }
        )


def open_dataset(spark: SparkSession, dataset: str | Dataset) -> Dataset:
    """Open the dataset at the given path, or return an existing `Dataset` unchanged."""
    return dataset if isinstance(dataset, Dataset) else FolderDataset(spark, dataset)
