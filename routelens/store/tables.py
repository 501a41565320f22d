"""Definitions of the store's tables, and the constraints that Parquet itself can't enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from routelens.operators.rollups import with_percentage
from routelens.schemas import (
    CHAIN_KEY,
    CHAIN_DAY_KEY,
    MEASURES,
    VENUE_KEY,
    VENUE_DAY_KEY,
    VENUE_HOUR_KEY,
)


class ConstraintError(ValueError):
    """Raised when rows have a duplicate key or a null in a key or required column."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: schema, constraints and partition columns.

    `name` is the table's directory in the store, and `sql_name` is its name in SQL queries.
    """

    name: str
    sql_name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    partitions: tuple[str, ...]
    stamp: str = "created_at"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. `df` must contain complete partitions.

        The percentage column is always recomputed as the row's share of its partition. A missing audit
        timestamp column defaults to the write time.
        """
        if "percentage" in self.columns:
            df = with_percentage(df, self.partitions)
        if self.stamp not in df.columns:
            df = df.withColumn(self.stamp, current_timestamp())
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def validate(self, df: DataFrame) -> int:
        """Return the row count, or raise `ConstraintError` if a constraint is violated."""
        any_null = " OR ".join(
            f"{column} IS NULL" for column in (*self.key, *self.required)
        )
        key_counts_df = df.groupBy(*self.key).agg(
            expr("count(*) AS copies"), expr(f"count_if({any_null}) AS nulls")
        )
        row_count, duplicate_key_count, null_row_count = key_counts_df.selectExpr(
            "coalesce(sum(copies), 0)",
            "count_if(copies > 1)",
            "coalesce(sum(nulls), 0)",
        ).first()
        if duplicate_key_count or null_row_count:
            raise ConstraintError(
                f"the {self.name} table refuses {duplicate_key_count} repeated keys "
                f"and {null_row_count} rows with a null in {', '.join((*self.key, *self.required))}"
            )
        return row_count


_USAGE_COLUMNS = {"dex_name": "string", **dict.fromkeys(MEASURES, "bigint")}
_PERCENTAGE_COLUMN = {"percentage": "decimal(5,2)"}

HOURLY = Table(
    name="hourly",
    sql_name="dex_usage_hourly",
    columns={
        "chain_id": "string",
        "date": "date",
        "hour": "int",
        **_USAGE_COLUMNS,
        "created_at": "timestamp",
    },
    key=VENUE_HOUR_KEY,
    required=MEASURES,
    partitions=CHAIN_DAY_KEY,
)
DAILY = Table(
    name="daily",
    sql_name="dex_usage_daily",
    columns={
        "chain_id": "string",
        "date": "date",
        **_USAGE_COLUMNS,
        **_PERCENTAGE_COLUMN,
        "created_at": "timestamp",
    },
    key=VENUE_DAY_KEY,
    required=MEASURES,
    partitions=CHAIN_DAY_KEY,
)
TOTALS = Table(
    name="totals",
    sql_name="dex_usage_total",
    columns={
        "chain_id": "string",
        **_USAGE_COLUMNS,
        **_PERCENTAGE_COLUMN,
        "first_seen": "date",
        "last_updated": "timestamp",
    },
    key=VENUE_KEY,
    required=MEASURES,
    partitions=CHAIN_KEY,
    stamp="last_updated",
)
LOG = Table(
    name="log",
    sql_name="etl_run_log",
    columns={
        "run_id": "bigint",
        "chain_id": "string",
        "run_date": "date",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "status": "string",
        "records_processed": "bigint",
        "error_message": "string",
        "created_at": "timestamp",
    },
    key=("run_id",),
    required=("chain_id", "run_date", "start_time", "status"),
    partitions=(),
)

# Internal state tables: imported totals, and each chain's totals through its last closed day.
OPENING_TOTALS = replace(
    TOTALS,
    name="_state/opening_totals",
    columns={
        column: data_type
        for column, data_type in TOTALS.columns.items()
        if column not in _PERCENTAGE_COLUMN
    },
)
BALANCES = replace(OPENING_TOTALS, name="_state/balances")

ROLLUPS = (HOURLY, DAILY, TOTALS)
TABLES = (*ROLLUPS, LOG)
