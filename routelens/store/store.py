"""Parquet storage for the four tables, as directories under one location.

Parquet has no transactions, so every write is idempotent instead, and rerunning a job is enough to
recover from a crash. Hourly and daily rows are overwritten per chain-day partition. Totals are never
incremented in place; they are recomputed from a balance and the subsequent daily rows. A store
supports only one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, desc

from routelens.days import ChainDay, group_days_by_chain, utc_now
from routelens.files import Folder
from routelens.operators.totals import rebuild_totals
from routelens.plans.columns import union_by_name
from routelens.plans.concurrency import run_concurrently
from routelens.plans.parameters import count_by_chain_day, create_parameter_df
from routelens.plans.scratch import materialize_with_metrics, scratch_scope
from routelens.plans.writing import (
    append_rows,
    create_rebalanced_writer,
    replace_partitions,
)
from routelens.sources.partitions import (
    list_chain_partitions,
    truncate_partitions,
    list_chain_day_partitions,
)
from routelens.store.ledger import Ledger
from routelens.store.tables import DAILY, HOURLY, LOG, TABLES, TOTALS, Table

logger = logging.getLogger(__name__)

_SCHEMAS_PATH = "_state/schemas"
_INITIALIZED_MARKER = "_state/initialized_at"

_ROW_COUNT_SCHEMA = "table_name string, present boolean, row_count bigint"


class Attempt(NamedTuple):
    """A run log row recording the outcome of one attempt to load a chain-day."""

    chain_id: str
    run_date: dt.date
    start_time: dt.datetime
    end_time: dt.datetime
    status: str
    records_processed: int
    error_message: str | None


class Store:
    """Reads and writes the tables at one location. The constructor doesn't touch storage; call `create` to set it up."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._ledger = Ledger(spark, self.folder)
        self._serves_sql = False

    def create(self, tables: Iterable[Table] = TABLES) -> Store:
        """Create any missing tables and record their schemas. Existing tables are unchanged."""
        for table in tables:
            if not self.exists(table):
                self.folder.write_text(
                    f"{_SCHEMAS_PATH}/{table.name}.ddl", table.schema
                )
                self.folder.make(table.name)
        return self

    def exists(self, table: Table) -> bool:
        return self.folder.exists(table.name)

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has never had rows, i.e. its directory contains only hidden files."""
        return not self.folder.has_match(f"{table.name}/[^_.]*")

    def require(self, tables: Iterable[Table] = TABLES) -> None:
        """Raise `FileNotFoundError` if any of the tables is missing."""
        if missing := [table.name for table in tables if not self.exists(table)]:
            raise FileNotFoundError(
                f"the store at {self.folder.path} lacks these tables: {', '.join(missing)}"
            )

    def read(self, table: Table) -> DataFrame:
        self.require([table])
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.folder.join(table.name))
            .select(*table.columns)
        )

    def register_views(self) -> None:
        """Register each table as a temporary view under its `sql_name`. Writes through this instance refresh the views."""
        self._serves_sql = True
        for table in TABLES:
            self._refresh_view(table)

    def row_counts(self) -> DataFrame:
        """Return one row per table with a `present` flag and its `row_count` (null for missing tables)."""

        def count_rows(table: Table) -> DataFrame:
            if not self.exists(table):
                return create_parameter_df(
                    self.spark, [(table.name, False, None)], _ROW_COUNT_SCHEMA
                )
            return self.read(table).selectExpr(
                f"'{table.name}' table_name", "true present", "count(*) row_count"
            )

        return union_by_name(map(count_rows, TABLES))

    def import_history(
        self, history: Mapping[Table, DataFrame], counted_through: dt.date | None = None
    ) -> None:
        """Seed empty tables with historical data in place of the initial backfill.

        Non-empty tables are skipped, and nothing is written unless all rows are valid. Imported totals become
        the opening balance that later loads add to. If they are known to include the imported daily rows through
        `counted_through`, reloading one of those days replaces its contribution; other days are added in full.
        """
        self.require(history)
        pending = {}
        for table, df in history.items():
            if self.is_empty(table):
                pending[table] = df
            else:
                logger.warning(
                    "The %s table has rows already; its history is not imported again",
                    table.name,
                )
        counts = self._validate(pending)
        if counts.get(DAILY):
            self.mark_initialized()
        if TOTALS in pending:
            self._ledger.open(pending[TOTALS], history.get(DAILY), counted_through)
        self._write_all(pending, counts)

    def write(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Validate all rows, then overwrite the affected partitions. The log table is append-only.

        A chain-day with no new rows keeps its existing data, so a source outage can't erase history.
        The DataFrames are evaluated several times; materialize them if they are expensive to compute.
        """
        self._write_all(dfs_by_table, self._validate(dfs_by_table))

    def write_no_rows(self, days: Collection[ChainDay]) -> None:
        """Truncate the hourly and daily partitions of chain-days that are known to be empty."""
        self._ledger.reopen(days)
        for table in (HOURLY, DAILY):
            partitions = list_chain_day_partitions(
                self._table_folder(table), group_days_by_chain(days)
            )
            self._replace_by_no_rows(
                table, [partitions[day] for day in days if day in partitions]
            )

    def refresh_totals(self, loaded_days: Sequence[ChainDay]) -> None:
        """Recompute the totals after writing the daily rows for `loaded_days`. Other chains are unchanged."""
        if loaded_days:
            with scratch_scope(self.spark):
                self._replace_totals(
                    self._ledger.totals(loaded_days), group_days_by_chain(loaded_days)
                )

    def rebuild_totals(self) -> None:
        """Rebuild the totals from the daily table. Imported totals are discarded only after the rebuild succeeds."""
        self.require([TOTALS])
        with scratch_scope(self.spark):
            self._replace_totals(rebuild_totals(self.read(DAILY)), None)
        self._ledger.forget_imported_totals()

    def last_run_id(self) -> int:
        """Return the highest run ID in the log, or 0 if the log is empty."""
        latest_run = self.read(LOG).select("run_id").orderBy(desc("run_id")).first()
        return latest_run["run_id"] if latest_run else 0

    def append_log(self, attempts: Sequence[Attempt]) -> None:
        """Append the attempts in order, assigning sequential run IDs after the current maximum."""
        logged_at = utc_now()
        rows = [
            (run_id, *attempt, logged_at)
            for run_id, attempt in enumerate(attempts, self.last_run_id() + 1)
        ]
        self._write(LOG, create_parameter_df(self.spark, rows, LOG.schema), len(rows))

    @property
    def initialized(self) -> bool:
        """Whether the initial backfill has completed."""
        return self.folder.exists(_INITIALIZED_MARKER)

    def mark_initialized(self) -> None:
        self.folder.write_text(_INITIALIZED_MARKER, utc_now().isoformat())

    def _validate(self, dfs_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
        checks = [partial(table.validate, df) for table, df in dfs_by_table.items()]
        return dict(
            zip(dfs_by_table, run_concurrently(self.spark, checks), strict=True)
        )

    def _write_all(
        self, dfs_by_table: Mapping[Table, DataFrame], counts: Mapping[Table, int]
    ) -> None:
        run_concurrently(
            self.spark,
            [
                partial(self._write, table, dfs_by_table[table], counts[table])
                for table in counts
            ],
        )

    def _write(self, table: Table, df: DataFrame, row_count: int) -> None:
        self.require([table])
        if not row_count:
            return
        if table is DAILY and self._ledger.closed_through():
            self._ledger.reopen(count_by_chain_day(df))
        if table.partitions:
            writer = create_rebalanced_writer(table.conform(df), table.partitions)
            replace_partitions(writer, self.folder.join(table.name))
        else:
            append_rows(table.conform(df), self.folder.join(table.name))
        self._refresh_view(table)

    def _replace_totals(
        self, totals_df: DataFrame, chains: Collection[str] | None
    ) -> None:
        """Overwrite the totals of the given chains (all if None), truncating those that no longer have any rows."""
        totals_df, metrics = materialize_with_metrics(
            totals_df, count=count("*"), chains=collect_set("chain_id")
        )
        self._write(TOTALS, totals_df, metrics["count"])
        partitions = list_chain_partitions(self._table_folder(TOTALS), "chain_id")
        stale_chains = (
            partitions.keys() if chains is None else partitions.keys() & chains
        ) - set(metrics["chains"])
        self._replace_by_no_rows(TOTALS, [partitions[chain] for chain in stale_chains])

    def _replace_by_no_rows(self, table: Table, partition_dirs: Sequence[str]) -> None:
        if partition_dirs:
            truncate_partitions(
                create_parameter_df(self.spark, [], table.schema),
                self._table_folder(table),
                partition_dirs,
            )
            self._refresh_view(table)

    def _table_folder(self, table: Table) -> Folder:
        return Folder(self.spark, self.folder.join(table.name))

    def _refresh_view(self, table: Table) -> None:
        if self._serves_sql:
            self.read(table).createOrReplaceTempView(table.sql_name)
