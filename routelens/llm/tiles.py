"""Tiled pairwise comparison within groups of any size, with bounded task size and no row per pair."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routelens.llm.words import run_start_mask
from routelens.plans.groups import skew_join_aggregate

_ROWS_PER_BATCH = 10_000


def assign_tiles(
    members: DataFrame, group_column: str, member_column: str, block_fraction: Column
) -> DataFrame:
    """Add a `tile` column so that each pair of a `probing` and a `probed` member of a group shares exactly one tile.

    Both sides are hashed into blocks, with each member taking up `block_fraction` of a block. A tile pairs one block
    from each side, and the two flags are updated to show which of those blocks each row belongs to.
    """
    block_counts = members.groupBy(group_column).agg(
        ceil(F.sum(when(col("probing"), block_fraction))).alias("height"),
        ceil(F.sum(when(col("probed"), block_fraction))).alias("width"),
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    grid_row = pmod(xxhash64(member_column), height)
    grid_column = pmod(xxhash64(member_column), width)
    row_tiles = when(
        col("probing"), sequence(grid_row * width, (grid_row + 1) * width - 1)
    ).otherwise(array())
    column_tiles = when(
        col("probed"), sequence(grid_column, height * width - 1, width)
    ).otherwise(array())
    return (
        skew_join_aggregate(members, block_counts.dropna(), [group_column])
        .withColumn("tile", explode(array_union(row_tiles, column_tiles)))
        .withColumn(
            "probing", col("probing") & (tile - tile % width == grid_row * width)
        )
        .withColumn("probed", col("probed") & (tile % width == grid_column))
        .drop("height", "width")
    )


def map_tiles(
    members: DataFrame,
    group_column: str,
    compare: Callable[[pa.Table], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return the rows that `compare` yields for each tile. Unlike `applyInArrow`, this batches small tiles together."""
    key_columns = [group_column, "tile"]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for tile in _iter_groups(batches, key_columns) for row in compare(tile)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows, strict=True)), schema=arrow_schema
            )

    return (
        members.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(compare_tiles, schema)
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.Table]:
    def iter_key_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_columns]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(batch)]
            ):
                yield [column[start] for column in columns], batch[start:end]

    for _, slices in groupby(iter_key_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in slices])
