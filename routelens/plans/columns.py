"""Small additions to the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression, such as JSON parsing, is evaluated only once per row.

    Spark inlines a column's expression into every downstream filter on it. It can't push such a filter
    below a generator, so exploding a single-element array prevents repeated evaluation.
    """
    return df.withColumn(col_name, explode(array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
