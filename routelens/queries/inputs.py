"""Common inputs shared by the queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routelens.jobs.load import Loader
from routelens.operators.legs import SwapFilter, swap_legs
from routelens.plans.scratch import create_scratch_folder
from routelens.sources.dataset import Dataset
from routelens.sources.swap_tree import ParquetTree
from routelens.store import DAILY, HOURLY, LOG, TOTALS, Store, Table

# Default as-of date: the last day of the raw swaps, which is incomplete.
AS_OF = dt.date(2025, 3, 17)

# Maps each store table to the dataset table that holds its history.
HISTORY_TABLES = {
    HOURLY: "stored_hourly",
    DAILY: "stored_daily",
    TOTALS: "stored_totals",
    LOG: "run_log",
}


def swap_filter(data: Dataset) -> SwapFilter:
    return SwapFilter(data.chains, data.excluded_tokens)


def get_filtered_swaps(data: Dataset) -> DataFrame:
    """Return the swaps that pass the chain and token filters."""
    return swap_filter(data).apply(data.table("swaps"))


def get_filtered_legs(data: Dataset) -> DataFrame:
    return swap_legs(get_filtered_swaps(data))


def history(data: Dataset, tables: Iterable[Table]) -> dict[Table, DataFrame]:
    return {table: data.table(HISTORY_TABLES[table]) for table in tables}


def create_output_folder(data: Dataset, purpose: str) -> str:
    """Return the path of a new job output folder that is kept until the application exits."""
    return create_scratch_folder(data.spark, purpose).path


def create_store(data: Dataset, seed_tables: Iterable[Table] = ()) -> Store:
    """Create a store and seed the given tables from the dataset's history."""
    store = Store(data.spark, create_output_folder(data, "store")).create()
    store.import_history(history(data, seed_tables))
    return store


@contextmanager
def tree_loader(
    data: Dataset, store: Store, days: Sequence[dt.date] | None = None
) -> Iterator[Loader]:
    """Yield a loader over a temporary chain/date/hour-partitioned copy of all swaps on `days` (default: all days)."""
    swaps_df = data.table("swaps")
    with create_scratch_folder(data.spark, "source") as folder:
        source = ParquetTree(data.spark, folder.path)
        source.append(
            swaps_df if days is None else swaps_df.filter(col("date").isin(list(days)))
        )
        yield Loader(source, store, data.chains, data.excluded_tokens)


def read_totals(store: Store) -> DataFrame:
    """Read the totals table without its audit timestamp column."""
    return (
        store.read(TOTALS)
        .withColumn("percentage", col("percentage").cast("double"))
        .drop(TOTALS.stamp)
    )
