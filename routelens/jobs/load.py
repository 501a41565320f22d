"""Load raw swaps into the store: daily runs, backfills, chain onboarding and catch-up runs.

These jobs differ only in which chain-days they request. Regardless of the number of chain-days, the source is
scanned and parsed once and each table is written once.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by

from routelens.days import (
    ChainDay,
    build_chain_days,
    days_before,
    days_between,
    group_days_by_chain,
    utc_now,
)
from routelens.operators.dashboard import filter_rollup
from routelens.operators.legs import SwapFilter, has_no_excluded_tokens, swap_legs
from routelens.operators.rollups import aggregate_hourly_and_daily_usage
from routelens.operators.source_audits import reload_plan
from routelens.plans.columns import union_by_name
from routelens.plans.concurrency import run_concurrently
from routelens.plans.parameters import collect_parameters, count_by_chain_day
from routelens.plans.scratch import materialize, scratch_scope
from routelens.sources.swap_tree import SwapTree
from routelens.store import DAILY, HOURLY, LOG, Attempt, ConstraintError, Store

logger = logging.getLogger(__name__)

INITIAL_DAYS = 7
MODES = ("init", "daily")

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_JOB_CANCELLED_MARKER = "[SPARK_JOB_CANCELLED]"
_READ_FAILURE_MARKER = "[FAILED_READ_FILE"


@dataclass(frozen=True)
class LoadResult:
    """The attempts that a load appended to the run log."""

    attempts: Sequence[Attempt]

    @property
    def records_processed(self) -> int:
        """Total number of hourly and daily rows written."""
        return sum(attempt.records_processed for attempt in self.attempts)

    @property
    def failures(self) -> list[Attempt]:
        return [attempt for attempt in self.attempts if attempt.status == "failed"]


@dataclass(frozen=True)
class Loader:
    """Loads one source into one store. `as_of` is always today's UTC date; only earlier days are complete."""

    source: SwapTree
    store: Store
    chains: Sequence[str]
    excluded_tokens: Sequence[str] = ()

    def start(
        self, as_of: dt.date, mode: str = "init", days: int = INITIAL_DAYS
    ) -> LoadResult:
        """Run the scheduled job. In 'init' mode, load the last `days` days until the initial load has succeeded."""
        if mode not in MODES:
            raise ValueError(f"the mode must be one of {MODES}, got {mode!r}")
        if mode == "daily" or self.store.initialized:
            return self.run_daily(as_of)
        result = self.load(build_chain_days(self.chains, days_before(as_of, days)))
        if not result.failures:
            self.store.mark_initialized()
        return result

    def run_daily(self, as_of: dt.date) -> LoadResult:
        """Load yesterday for all chains."""
        return self.load(build_chain_days(self.chains, days_before(as_of, 1)))

    def backfill(
        self,
        start_date: dt.date,
        end_date: dt.date,
        chains: Sequence[str] | None = None,
    ) -> LoadResult:
        """Load an inclusive date range, for some or all of the chains."""
        return self.load(
            build_chain_days(
                self.chains if chains is None else chains,
                days_between(start_date, end_date),
            )
        )

    def onboard(
        self, chain: str, as_of: dt.date, days: int = INITIAL_DAYS
    ) -> LoadResult:
        """Load the last `days` days of a newly configured chain, leaving the other chains unchanged."""
        if chain not in self.chains:
            raise ValueError(
                f"add {chain!r} to the configured chains first, or daily runs will pass it over"
            )
        chain_days = build_chain_days([chain], days_before(as_of, days))
        if not self.source.has_files(chain_days):
            logger.warning(
                "Chain %s has no source files from %s to %s",
                chain,
                chain_days[0].date,
                chain_days[-1].date,
            )
        return self.load(chain_days)

    def catch_up(self, as_of: dt.date, listing: DataFrame | None = None) -> LoadResult:
        """Reload the chain-days that were missed or have late-arriving files, then rebuild the totals.

        Pass an inventory of the source files as `listing` to avoid listing a large directory tree.
        """
        files = self.source.listing() if listing is None else listing
        stale_days = count_by_chain_day(
            reload_plan(files, self.store.read(LOG), self.chains, as_of)
        )
        return self.load(stale_days, rebuild_totals=True)

    def retry_failed(self, day: dt.date) -> LoadResult:
        """Reload a day for the configured chains whose latest attempt for that day failed."""
        attempts = self.store.read(LOG).filter(
            (col("run_date") == day) & col("chain_id").isin(list(self.chains))
        )
        latest_status = attempts.groupBy("chain_id").agg(
            max_by("status", "run_id").alias("status")
        )
        failed_rows = collect_parameters(
            latest_status.filter("status = 'failed'"), "chains"
        )
        return self.load(
            build_chain_days((row["chain_id"] for row in failed_rows), [day])
        )

    def restate(self, previous_exclusions: Sequence[str]) -> LoadResult:
        """Remove swaps of newly excluded tokens from a store that was loaded with `previous_exclusions`.

        Only stored chain-days that lose legs are reloaded. Those whose source files no longer exist are left unchanged.
        """
        stored_days = count_by_chain_day(
            filter_rollup(self.store.read(DAILY), self.chains)
        )
        swaps = self.source.read_chain_days(stored_days)
        for date, chain in sorted(stored_days.keys() - count_by_chain_day(swaps)):
            logger.warning(
                "Chain %s has no source files for %s any more, so that day is kept as it is",
                chain,
                date,
            )
        previously_included = SwapFilter(self.chains, previous_exclusions).apply(swaps)
        newly_excluded = previously_included.filter(
            ~coalesce(has_no_excluded_tokens(self.excluded_tokens), lit(False))
        )
        return self.load(
            count_by_chain_day(swap_legs(newly_excluded)), trust_empty=True
        )

    def load(
        self,
        chain_days: Iterable[ChainDay],
        rebuild_totals: bool = False,
        trust_empty: bool = False,
    ) -> LoadResult:
        """Load and log each chain-day. Read failures are isolated per chain-day and write failures per chain.

        Unless `trust_empty` is set, a chain-day without legs keeps its stored rows, so an outage can't erase history.
        """
        self.store.require()
        chain_days, start_time = sorted(set(chain_days)), utc_now()
        errors: dict[ChainDay, str] = {}
        record_counts: dict[ChainDay, int] = {}

        def save_usage(usage: DataFrame, days: Sequence[ChainDay]) -> None:
            written_counts = write_rollups(
                self.store, filter_rollup(usage, list(group_days_by_chain(days)))
            )
            if trust_empty:
                self.store.write_no_rows(set(days) - set(written_counts))
            if not rebuild_totals:
                self.store.refresh_totals(days if trust_empty else list(written_counts))
            record_counts.update(written_counts)

        try:
            with scratch_scope(self.store.spark):
                if usage_dfs := self._extract(chain_days, errors):
                    extracted_days = [day for day in chain_days if day not in errors]
                    _save_with_per_chain_fallback(
                        partial(save_usage, union_by_name(usage_dfs)),
                        extracted_days,
                        errors,
                    )
                if rebuild_totals:
                    self.store.rebuild_totals()
        except Exception as error:
            log_attempts(
                self.store,
                chain_days,
                start_time,
                {},
                dict.fromkeys(chain_days, _summarize_error(error)),
            )
            raise
        return log_attempts(self.store, chain_days, start_time, record_counts, errors)

    def _extract(
        self, chain_days: Sequence[ChainDay], errors: dict[ChainDay, str]
    ) -> list[DataFrame]:
        """Aggregate the chain-days in one job. Isolate read failures by splitting by chain, then bisecting by day."""
        if not chain_days:
            return []
        days_by_chain = group_days_by_chain(chain_days)
        try:
            swaps = SwapFilter(list(days_by_chain), self.excluded_tokens).apply(
                self.source.read_chain_days(chain_days)
            )
            return [materialize(aggregate_hourly_and_daily_usage(swap_legs(swaps)))]
        except _SPARK_ERRORS as error:
            if _READ_FAILURE_MARKER not in _summarize_error(error):
                raise
            if len(chain_days) == 1:
                errors[chain_days[0]] = _summarize_error(error)
                logger.error(
                    "Can't load %s on %s: %s",
                    chain_days[0].chain_id,
                    chain_days[0].date,
                    errors[chain_days[0]],
                )
                return []
        if len(days_by_chain) > 1:
            subsets = [
                build_chain_days([chain], chain_dates)
                for chain, chain_dates in days_by_chain.items()
            ]
        else:
            subsets = [
                chain_days[: len(chain_days) // 2],
                chain_days[len(chain_days) // 2 :],
            ]
        return [usage for subset in subsets for usage in self._extract(subset, errors)]


def _save_with_per_chain_fallback(
    save: Callable[[Sequence[ChainDay]], None],
    chain_days: Sequence[ChainDay],
    errors: dict[ChainDay, str],
) -> None:
    """Save all chains at once, falling back to one chain at a time on failure. Saving is idempotent."""
    days_by_chain = group_days_by_chain(chain_days)
    try:
        save(chain_days)
        return
    except (*_SPARK_ERRORS, ConstraintError, OSError) as error:
        if _JOB_CANCELLED_MARKER in _summarize_error(error):
            raise
        if len(days_by_chain) == 1:
            errors.update(dict.fromkeys(chain_days, _summarize_error(error)))
            logger.error(
                "Can't store %s: %s", chain_days[0].chain_id, _summarize_error(error)
            )
            return
    for chain, dates in days_by_chain.items():
        _save_with_per_chain_fallback(save, build_chain_days([chain], dates), errors)


def write_rollups(store: Store, usage: DataFrame) -> dict[ChainDay, int]:
    """Overwrite the chain-days in a materialized `aggregate_hourly_and_daily_usage` result and return their row counts."""
    write = partial(
        store.write,
        {HOURLY: usage.filter("hour IS NOT NULL"), DAILY: usage.filter("hour IS NULL")},
    )
    _, record_counts = run_concurrently(
        store.spark, [write, partial(count_by_chain_day, usage)]
    )
    return record_counts


def log_attempts(
    store: Store,
    chain_days: Sequence[ChainDay],
    start_time: dt.datetime,
    record_counts: Mapping[ChainDay, int],
    errors: Mapping[ChainDay, str],
) -> LoadResult:
    """Log an attempt per chain-day, oldest first. One with no records and no error is a success with 0 records."""
    end_time = utc_now()
    attempts = [
        Attempt(
            chain_id=chain_day.chain_id,
            run_date=chain_day.date,
            start_time=start_time,
            end_time=end_time,
            status="failed" if chain_day in errors else "success",
            records_processed=record_counts.get(chain_day, 0),
            error_message=errors.get(chain_day),
        )
        for chain_day in sorted(chain_days)
    ]
    store.append_log(attempts)
    result = LoadResult(attempts)
    logger.info(
        "Processed %d records; %d of %d chain-days failed",
        result.records_processed,
        len(errors),
        len(chain_days),
    )
    return result


def _summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else f"{type(error).__name__}: {error}"
    )
    return message.splitlines()[0]
