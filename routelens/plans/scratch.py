"""Intermediate tables materialized in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from routelens.files import NO_CHECKSUM_FILES, TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[TempFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> TempFolder:
    """Return a new, empty temporary folder under the checkpoint directory."""
    return TempFolder(
        spark, f"{get_checkpoint_dir(spark)}/routelens-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized inside the block on exit, so that long-running jobs don't leak scratch files.

    Yields a variant of `materialize` for the block's result, whose tables outlive the block.
    """
    materialize_result = partial(_write_table, scope=_current_scope.get())
    with create_scratch_folder(spark, "steps") as folder:
        token = _current_scope.set(folder)
        try:
            yield materialize_result
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to the checkpoint directory and return a DataFrame that reads them back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives the optimizer
    accurate size statistics, so the result is broadcast only when it is actually small.
    The table exists until it is released, or until the enclosing `scratch_scope` or the application ends.
    """
    return _write_table(rows, _current_scope.get())


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized_df, metrics["count"]


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            folder.discard()


def _write_table(rows: DataFrame, scope: TempFolder | None) -> DataFrame:
    spark = rows.sparkSession
    if scope:
        folder = TempFolder(spark, scope.join(uuid.uuid4().hex), until_exit=False)
    else:
        folder = create_scratch_folder(spark, "step")
    rows.write.options(**NO_CHECKSUM_FILES).parquet(folder.path, "append")
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[materialized_df] = folder
    return materialized_df
