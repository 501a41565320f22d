"""Dataset adapter that lets the built-in queries audit and analyse a live deployment directly."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from routelens.days import build_chain_days
from routelens.jobs.load import Loader
from routelens.queries.inputs import HISTORY_TABLES
from routelens.sources.dataset import Dataset


class LiveDataset(Dataset):
    """Read-only view of a loader's store and source. Source reads cover all chains, optionally limited to `days`."""

    def __init__(self, loader: Loader, days: Sequence[dt.date] | None = None):
        super().__init__(loader.store.spark)
        self.chains = loader.chains
        self.excluded_tokens = loader.excluded_tokens
        self._source = loader.source
        self._store = loader.store
        self._days = days

    def table(self, name: str) -> DataFrame:
        if name == "swaps":
            return self._source.read(days=self._days)
        if name == "source_files":
            return self._source.listing(
                self._days and build_chain_days(self._source.chains(), self._days)
            )
        for table, history_name in HISTORY_TABLES.items():
            if name == history_name:
                return self._store.read(table).drop("percentage")
        raise ValueError(
            f"a deployment has no {name} table; this query needs a dataset folder"
        )
