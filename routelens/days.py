"""Helpers for UTC dates and chain-days, the unit in which data is loaded, overwritten and logged."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


class ChainDay(NamedTuple):
    """A key identifying one chain on one day. Sorts by date, then by chain."""

    date: dt.date
    chain_id: str


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def days_between(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the range is reversed: {start_date} is after {end_date}")
    return [
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def days_before(as_of: dt.date, num_days: int) -> list[dt.date]:
    """Return the `num_days` complete days before `as_of`, oldest first."""
    if num_days < 1:
        raise ValueError(f"at least one day is needed, got {num_days}")
    return days_between(
        as_of - dt.timedelta(days=num_days), as_of - dt.timedelta(days=1)
    )


def days_in_time_range(start: str, end: str) -> list[dt.date]:
    """Return the dates spanned by two 'YYYY-MM-DD HH:MM:SS' timestamps, inclusive."""
    start_time, end_time = (
        dt.datetime.strptime(time, TIME_FORMAT) for time in (start, end)
    )
    if start_time > end_time:
        raise ValueError(f"the range is reversed: {start} is after {end}")
    return days_between(start_time.date(), end_time.date())


def build_chain_days(chains: Iterable[str], days: Iterable[dt.date]) -> list[ChainDay]:
    """Return every distinct combination of chain and day, oldest first."""
    distinct_chains = set(chains)
    return sorted({ChainDay(day, chain) for day in days for chain in distinct_chains})


def group_days_by_chain(chain_days: Iterable[ChainDay]) -> dict[str, list[dt.date]]:
    """Map each chain to its distinct dates, oldest first."""
    days_by_chain: dict[str, list[dt.date]] = {}
    for day, chain in sorted(set(chain_days)):
        days_by_chain.setdefault(chain, []).append(day)
    return days_by_chain
