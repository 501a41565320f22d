"""Conversion of job parameters, such as chain lists and calendars, between Python and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routelens.days import ChainDay, group_days_by_chain

MAX_PARAMETER_ROWS = 100_000
CHAIN_DAY_SCHEMA = "date date, chain_id string"


def collect_parameters(rows: DataFrame, description: str) -> list[Row]:
    """Collect rows to the driver. Their count must depend on the configuration or calendar, never on data volume."""
    collected = rows.limit(MAX_PARAMETER_ROWS + 1).collect()
    if len(collected) > MAX_PARAMETER_ROWS:
        raise ValueError(
            f"more than {MAX_PARAMETER_ROWS} {description} can't be passed to one job"
        )
    return collected


def create_parameter_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to get a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_chain_day_df(
    spark: SparkSession, chain_days: Iterable[ChainDay]
) -> DataFrame:
    """Create a DataFrame of the distinct chain-days."""
    return create_parameter_df(spark, set(chain_days), CHAIN_DAY_SCHEMA)


def count_by_chain_day(rows: DataFrame) -> dict[ChainDay, int]:
    """Return the row count for each chain-day in `rows`, oldest first."""
    counts = collect_parameters(rows.groupBy(*ChainDay._fields).count(), "chain-days")
    return {ChainDay(date, chain): count for date, chain, count in sorted(counts)}


def within_chain_days(chain_days: Iterable[ChainDay]) -> Column:
    """Build a predicate on `chain_id` and `date` that matches exactly these chain-days and allows partition pruning."""
    predicates = (
        (col("chain_id") == chain) & col("date").isin(days)
        for chain, days in group_days_by_chain(chain_days).items()
    )
    return reduce(or_, predicates, lit(False))
