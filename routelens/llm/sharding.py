"""Range partitioning of ordered row groups into contiguous shards, minimizing the size of the largest shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from routelens.llm.rows import select_named, unused_column_prefix, written_steps
from routelens.plans.groups import with_row_number
from routelens.plans.scratch import materialize_with_metrics

ID_BYTES = 8


def stored_bytes(text: Column | str) -> Column:
    """Return a document's storage size in bytes: its id plus its UTF-8 text, with null text counted as 0."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ID_BYTES


def shard_documents(
    docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Apply `assign_shards` by byte size, in text hash order. Identical texts share a shard, as do null texts."""
    return assign_shards(
        docs,
        n_shards,
        xxhash64(text_column),
        stored_bytes(text_column),
        [col(id_column)],
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group: Column,
    size: Column,
    order: Sequence[Column] = (),
    detail: int = 16_384,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, the zero-based row number within that shard.

    Rows with the same integer `group` stay together, and each shard holds a range of groups. Subject to that, the total
    `size` of the largest shard is minimized, and shards are balanced within that capacity. Slots are sorted by group,
    then by `order`. Tied and duplicate rows get distinct slots. A null group or size is treated as 0. If there are
    fewer groups than shards, some shards are empty.

    The search is exact and collects a small multiple of `detail` aggregates at a time, regardless of the group count.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = coalesce(group.cast("long"), lit(0))
    with written_steps(df.sparkSession):
        sizes = select_named(df, key=key, size=coalesce(size.cast("long"), lit(0)))
        boundaries = _find_shard_boundaries(
            sizes.groupBy("key").agg(F.sum("size").alias("size")), n_shards, detail
        )

    shard_col = unused_column_prefix(df)
    slot_col = f"{shard_col}_slot"
    packed = select_named(df, row=struct("*"), key=key, order=struct(lit(0), *order))
    packed = packed.withColumn(shard_col, _bisect_right(boundaries, col("key")))
    numbered = with_row_number(packed, [shard_col], ["key", "order"], slot_col).select(
        "row.*", shard_col, slot_col
    )
    return numbered.withColumns(
        {"shard": col(shard_col), "slot": col(slot_col) - 1}
    ).drop(shard_col, slot_col)


class _KeyRange(NamedTuple):
    """A range of consecutive groups with keys from `low` to `high`, inclusive."""

    low: int
    high: int
    groups: int
    size: int


def _find_shard_boundaries(groups: DataFrame, n_shards: int, detail: int) -> list[int]:
    """Return the starting key of each shard after the first.

    The search runs on a histogram of size by key range. Whenever it depends on a split point inside a bin, Spark
    refines the bins around that point, until every split falls between two groups.
    """
    aggs = {
        "low": F.min("key"),
        "high": F.max("key"),
        "groups": F.count("*"),
        "size": F.sum("size"),
    }
    groups, metrics = materialize_with_metrics(groups, **aggs, smallest=F.min("size"))
    if not metrics["groups"]:
        return []
    if metrics.pop("smallest") < 0:
        raise ValueError("sizes can't be negative")
    bins, fan_out = [_KeyRange(**metrics)], max(4, detail // n_shards)
    while True:
        histogram = _SizeHistogram(bins)
        splits, candidate_splits = histogram.even_cuts(
            n_shards, histogram.least_capacity(n_shards)
        )
        coarse_bins = histogram.coarse_around(candidate_splits, fan_out // 4)
        if not coarse_bins:
            starts = (bisect_left(histogram.edges, split) for split in splits)
            return [bins[start].low for start in starts if start < len(bins)]

        bin_index = _bisect_right([bin_.low for bin_ in coarse_bins], col("key")) - 1
        widths = [
            1 if count <= fan_out else (high - low) // fan_out + 1
            for low, high, count, _ in coarse_bins
        ]
        binned = groups.withColumn("stretch", bin_index).withColumn(
            "width", get(_long_array_literal(widths), "stretch")
        )
        binned = binned.filter(
            col("key")
            <= get(_long_array_literal([bin_.high for bin_ in coarse_bins]), "stretch")
        )
        bin_stats = binned.groupBy("stretch", expr("key div width")).agg(
            *(v.alias(n) for n, v in aggs.items())
        )
        refined_bins = map(
            _KeyRange._make, bin_stats.select(*_KeyRange._fields).collect()
        )
        bins = sorted({*bins} - {*coarse_bins} | {*refined_bins})


class _SizeHistogram:
    """A cumulative histogram of size by key range. A bin with multiple groups is assumed to be splittable anywhere.

    This relaxation gives a lower bound on the required capacity, so a solution that splits no bin is optimal.
    """

    def __init__(self, bins: Sequence[_KeyRange]):
        self.stretches = bins
        self.edges = [0, *accumulate(bin_.size for bin_ in bins)]
        self.total = self.edges[-1]

    def least_capacity(self, n_shards: int) -> int:
        """Binary search for the minimum shard capacity at which greedy packing fits all groups."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(n_shards):
                offset = self._cuts_around(offset + capacity)[0]
            return offset == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def even_cuts(self, n_shards: int, capacity: int) -> tuple[list[int], list[int]]:
        """Return balanced split points within `capacity`, and all candidate splits that the choice depends on.

        Filling every shard to capacity would leave the last ones underfilled. Each shard therefore takes an equal share
        of the remaining size, or more if the rest would not otherwise fit in the remaining shards.
        """
        min_splits = [self.total]
        for _ in range(n_shards - 1):
            min_splits.append(self._cuts_around(min_splits[-1] - capacity)[1])
        splits = []
        candidate_splits = list(min_splits)
        offset = 0
        for remaining_shards in range(n_shards - 1, 0, -1):
            target = offset + max(1, (self.total - offset) // (remaining_shards + 1))
            below, above = self._cuts_around(target)
            nearest = (
                below if below > offset and target - below <= above - target else above
            )
            max_split = self._cuts_around(offset + capacity)[0]
            offset = min(max(nearest, min_splits[remaining_shards]), max_split)
            splits.append(offset)
            candidate_splits += [nearest, max_split]
        return splits, candidate_splits

    def coarse_around(self, offsets: Sequence[int], radius: int) -> list[_KeyRange]:
        """Return the multi-group bins that are split by an offset or lie within `radius` groups of a split bin."""
        cumulative_groups = [0, *accumulate(bin_.groups for bin_ in self.stretches)]
        nearby = set()
        for offset in offsets:
            i = bisect_right(self.edges, offset) - 1
            if offset > self.edges[i]:
                first = (
                    bisect_right(
                        cumulative_groups, max(0, cumulative_groups[i] - radius)
                    )
                    - 1
                )
                nearby.update(
                    self.stretches[
                        first : bisect_left(
                            cumulative_groups, cumulative_groups[i + 1] + radius
                        )
                    ]
                )
        return sorted(bin_ for bin_ in nearby if bin_.groups > 1)

    def _cuts_around(self, offset: int) -> tuple[int, int]:
        """Return the last valid split point at or before `offset`, and the first at or after it."""
        offset = min(max(offset, 0), self.total)
        i = bisect_right(self.edges, offset) - 1
        if offset == self.edges[i] or self.stretches[i].groups > 1:
            return offset, offset
        return self.edges[i], self.edges[i + 1]


def _bisect_right(bounds: Sequence[int], key: Column) -> Column:
    """Count the sorted bounds that are less than or equal to `key`, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]).cast(
        "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(_long_array_literal(bounds), count + step - 1) <= key, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a JSON string, which takes a single JVM call instead of one per element."""
    return from_json(lit(str(list(values))), "array<long>")
