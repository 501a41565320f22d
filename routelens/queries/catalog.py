"""Lookup of queries and their SQL definitions by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from routelens.queries import (
    audits,
    estimates,
    loads,
    reports,
    routes,
    scans,
    streams,
    trends,
    usage,
)

Query = Callable[..., DataFrame]

_MODULES = (usage, scans, loads, reports, audits, routes, trends, estimates, streams)
_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_defaults(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a query's DuckDB SQL, which reads views of the dataset's tables and is independent of the Spark code."""
    return prepend_dependency_ctes(_read_sql(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the dependencies listed in a statement's '-- uses:' line as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql(name))
                    ctes[name] = f"{name} AS (\n{_read_sql(name)})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def _read_sql(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
