"""The hourly, daily, totals and log tables that the jobs maintain."""

from routelens.store.store import Attempt, Store
from routelens.store.tables import (
    DAILY,
    HOURLY,
    LOG,
    ROLLUPS,
    TABLES,
    TOTALS,
    ConstraintError,
    Table,
)

__all__ = [
    "DAILY",
    "HOURLY",
    "LOG",
    "ROLLUPS",
    "TABLES",
    "TOTALS",
    "Attempt",
    "ConstraintError",
    "Store",
    "Table",
]
