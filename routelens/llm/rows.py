"""Helpers for processing a narrow projection of a DataFrame and joining results back without column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from routelens.plans.columns import with_column_once
from routelens.plans.scratch import scratch_scope
from routelens.session import default_settings

DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1
MAX_BROADCAST_IDS = 2_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_SETTINGS = {
    # Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

ColumnBuilder = Callable[[Column], dict[str, Column]]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already configures a size.

    Each batch is held in several copies outside the JVM heap. The setting is not restored because evaluation is lazy.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` for corpus-scale steps that keeps only one step's shuffle files on disk at a time."""
    limit_arrow_batches(spark)
    with default_settings(spark, _STEP_SETTINGS), scratch_scope(
        spark
    ) as persist_result:
        yield persist_result


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the composite key that identifies and sorts documents: the id (nulls last), then a hash of the text."""
    return {
        "doc": coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL)),
        "variant": xxhash64(text_column),
    }


def select_named(df: DataFrame, **columns: Column) -> DataFrame:
    return df.select(*(value.alias(name) for name, value in columns.items()))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc`, `variant` and `text`, replacing null text with an empty string."""
    return select_named(
        docs,
        **document_key(id_column, text_column),
        text=coalesce(text_column, lit("")),
    )


def extend(df: DataFrame, value: Column, columns: ColumnBuilder) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns derived from it."""
    temp_column = unused_column_prefix(df)
    return (
        with_column_once(df, temp_column, value)
        .withColumns(columns(col(temp_column)))
        .drop(temp_column)
    )


def join_results(
    df: DataFrame, key: Mapping[str, Column], results: DataFrame, columns: ColumnBuilder
) -> DataFrame:
    """Left join `results`, which must have one row per key, and add the columns derived from the matching row.

    `columns` receives the non-key result columns as a struct, which is null for unmatched rows. Results are much
    smaller than texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    temp_column = unused_column_prefix(df)
    join_keys = {f"{temp_column}_{name}": value for name, value in key.items()}
    result_struct = struct(*(column for column in results.columns if column not in key))
    lookup = results.select(*key, result_struct).toDF(*join_keys, temp_column)
    joined = df.withColumns(join_keys).join(
        lookup.hint("shuffle_hash"), list(join_keys), "left"
    )
    return joined.withColumns(columns(col(temp_column))).drop(temp_column, *join_keys)


def filter_by_ids(
    df: DataFrame, id_column: str, ids: DataFrame, id_count: int, how: str = "semi"
) -> DataFrame:
    """Filter `df` with a semi or anti join against `ids`, a single-column DataFrame of `id_count` integers.

    Up to `MAX_BROADCAST_IDS` ids are broadcast to avoid shuffling the texts. Larger sets use a shuffle join.
    """
    lookup = ids.toDF(temp_column := unused_column_prefix(df))
    if id_count <= MAX_BROADCAST_IDS:
        lookup = broadcast(lookup)
    return df.join(lookup, col(id_column) == col(temp_column), how)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced inside a higher-order function."""
    return transform(array(value), lambda bound: func(bound))[0]


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "_own"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix
