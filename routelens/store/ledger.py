"""Track which daily rows count toward the totals, and keep a running balance so loads avoid a full scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routelens.days import ChainDay, group_days_by_chain, utc_now
from routelens.files import Folder
from routelens.operators.totals import merge_totals, compute_opening_balance
from routelens.plans.columns import union_by_name
from routelens.plans.parameters import (
    CHAIN_DAY_SCHEMA,
    create_chain_day_df,
    count_by_chain_day,
    create_parameter_df,
)
from routelens.plans.scratch import materialize
from routelens.plans.writing import (
    append_rows,
    create_rebalanced_writer,
    replace_partitions,
)
from routelens.sources.partitions import read_chain_days, list_chain_day_partitions
from routelens.store.tables import BALANCES, DAILY, OPENING_TOTALS

# Days within this window of a load's latest date stay open. Older days are closed once this many have accumulated.
OPEN_DAYS = 7

_COUNTED_DAYS_PATH = "_state/counted_days"
_CLOSED_THROUGH_PATH = "_state/closed_through.json"
_REBUILT_MARKER = "_state/totals_rebuilt_at"


class Ledger:
    """Computes totals as a running balance plus the subsequent daily rows.

    A chain's balance starts from its imported totals, if any, and accumulates days as they are closed. With imported
    totals, only chain-days loaded since the import count; otherwise all do. The closed balance is only a cache: it is
    invalidated before a closed day is rewritten and committed only after it is written, so a crash can't corrupt it.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder

    def open(
        self,
        totals_df: DataFrame,
        daily_df: DataFrame | None,
        counted_through: dt.date | None,
    ) -> None:
        """Initialize the ledger from imported totals that include the daily rows through `counted_through`."""
        self._vouch_for({})
        if counted_through and daily_df is not None:
            counted_df = daily_df.filter(col("date") <= counted_through)
            self._note_counted(count_by_chain_day(counted_df))
            totals_df = compute_opening_balance(totals_df, counted_df)
        OPENING_TOTALS.conform(totals_df).write.parquet(
            self._folder.join(OPENING_TOTALS.name), "overwrite"
        )

    def forget_imported_totals(self) -> None:
        self._vouch_for({})
        self._folder.write_text(_REBUILT_MARKER, utc_now().isoformat())

    def reopen(self, rewritten_days: Iterable[ChainDay]) -> None:
        """Invalidate the balance of each chain that has a closed day about to be rewritten."""
        cutoffs = self.closed_through()
        stale_chains = {
            chain
            for day, chain in rewritten_days
            if chain in cutoffs and day <= cutoffs[chain]
        }
        self._vouch_for(
            {chain: day for chain, day in cutoffs.items() if chain not in stale_chains}
        )

    def totals(self, loaded_days: Sequence[ChainDay]) -> DataFrame:
        """Compute the totals for the chains in `loaded_days`, closing any days that are due."""
        cutoffs, days_by_chain = self.closed_through(), group_days_by_chain(loaded_days)
        open_days = self._open_days(loaded_days, cutoffs)
        due = group_days_by_chain(
            day
            for day in open_days
            if (days_by_chain[day.chain_id][-1] - day.date).days > OPEN_DAYS
        )
        if days_to_close := {
            ChainDay(day, chain)
            for chain, days in due.items()
            if len(days) >= OPEN_DAYS
            for day in days
        }:
            cutoffs = self._close(days_to_close, cutoffs)
        remaining_days = [
            ChainDay(day, chain)
            for day, chain in open_days
            if day > cutoffs.get(chain, dt.date.min)
        ]
        return self._add_up(days_by_chain, cutoffs, remaining_days)

    def closed_through(self) -> dict[str, dt.date]:
        """Return the cutoff (last date included in the balance) for each chain that has closed days."""
        return {
            chain: dt.date.fromisoformat(day)
            for chain, day in self._folder.read_json(_CLOSED_THROUGH_PATH).items()
        }

    def _close(
        self, days_to_close: Collection[ChainDay], cutoffs: Mapping[str, dt.date]
    ) -> dict[str, dt.date]:
        days_by_chain = group_days_by_chain(days_to_close)
        balances_df = materialize(
            BALANCES.conform(self._add_up(days_by_chain, cutoffs, days_to_close))
        )
        self._vouch_for(
            {chain: day for chain, day in cutoffs.items() if chain not in days_by_chain}
        )
        replace_partitions(
            create_rebalanced_writer(balances_df, BALANCES.partitions),
            self._folder.join(BALANCES.name),
        )
        written_chains = (
            chain for (chain,) in balances_df.select("chain_id").distinct().collect()
        )
        self._vouch_for(
            {
                **self.closed_through(),
                **{chain: days_by_chain[chain][-1] for chain in written_chains},
            }
        )
        return self.closed_through()

    def _add_up(
        self,
        chains: Collection[str],
        cutoffs: Mapping[str, dt.date],
        days: Iterable[ChainDay],
    ) -> DataFrame:
        balance_dfs = [create_parameter_df(self._spark, [], BALANCES.schema)]
        opening_chains = (
            [chain for chain in chains if chain not in cutoffs]
            if self._has_imported_totals()
            else []
        )
        for table, chain_ids in (
            (BALANCES, [chain for chain in chains if chain in cutoffs]),
            (OPENING_TOTALS, opening_chains),
        ):
            if chain_ids:
                balance_dfs.append(
                    self._read(table.name, table.schema).filter(
                        col("chain_id").isin(chain_ids)
                    )
                )
        daily_df = read_chain_days(
            self._spark, self._folder.join(DAILY.name), DAILY.schema, days
        )
        return merge_totals(union_by_name(balance_dfs), daily_df)

    def _open_days(
        self, loaded_days: Sequence[ChainDay], cutoffs: Mapping[str, dt.date]
    ) -> set[ChainDay]:
        """Mark `loaded_days` as counted and return their chains' counted days that aren't in a balance yet."""
        last_closed = {
            chain: cutoffs.get(chain, dt.date.min) for _, chain in loaded_days
        }
        if self._has_imported_totals():
            recorded_days = set()
            if self._folder.exists(_COUNTED_DAYS_PATH):
                recent_df = self._read(_COUNTED_DAYS_PATH, CHAIN_DAY_SCHEMA).filter(
                    f"date > '{min(last_closed.values())}'"
                )
                recorded_days = set(count_by_chain_day(recent_df))
            self._note_counted(set(loaded_days) - recorded_days)
            counted_days = recorded_days | set(loaded_days)
        else:
            counted_days = list_chain_day_partitions(
                Folder(self._spark, self._folder.join(DAILY.name)), last_closed
            )
        return {
            day
            for day in counted_days
            if day.date > last_closed.get(day.chain_id, dt.date.max)
        }

    def _note_counted(self, days: Collection[ChainDay]) -> None:
        if days:
            append_rows(
                create_chain_day_df(self._spark, days),
                self._folder.join(_COUNTED_DAYS_PATH),
            )

    def _vouch_for(self, cutoffs: Mapping[str, dt.date]) -> None:
        if cutoffs != self.closed_through():
            self._folder.replace_json(
                _CLOSED_THROUGH_PATH,
                {chain: day.isoformat() for chain, day in cutoffs.items()},
            )

    def _has_imported_totals(self) -> bool:
        return self._folder.exists(OPENING_TOTALS.name) and not self._folder.exists(
            _REBUILT_MARKER
        )

    def _read(self, relative_path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._folder.join(relative_path))
