"""Candidate generation for edit-distance joins on lines, using an inverted segment index (Li et al., "Pass-Join").

Each line is split into `max_edits + 1` segments, so any line within `max_edits` edits contains one of them unchanged.
The index is keyed by line length, segment number and segment text. Each line probes it for its own length and every
shorter length within the threshold, using only the substrings that could match such a segment.

This holds for any split points, and the initial ones are evenly spaced. Lines generated from one template skew the
keys of its fixed parts, so the lines under a skewed key are re-split through the parts where they differ.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    element_at,
    explode,
    floor,
    inline,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from routelens.llm.rows import filter_by_ids
from routelens.llm.tiles import map_tiles
from routelens.llm.words import combine
from routelens.plans.columns import union_by_name
from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import materialize, materialize_and_count

# Re-split a key that spans more than this many blocks, if that reduces its candidate pairs to below this ratio.
_SKEW_THRESHOLD_BLOCKS = 2
_MAX_REMAINING_PAIR_RATIO = 0.25
_MAX_RESPLITS = 4


def build_candidate_lists(lines: DataFrame, max_edits: int, load: Column) -> DataFrame:
    """Return each index key (`entry`) shared by two or more lines, along with those lines (`id`, `line`, `length`).

    Any two lines within `max_edits` edits share a key under which the shorter one is indexed and flagged as `probed`.
    `load` is the fraction of a block that a line occupies. It controls how finely keys are split, but never affects
    which matches are found.
    """

    def join_lines(postings: DataFrame) -> DataFrame:
        postings, count = materialize_and_count(postings)
        return materialize(
            filter_by_ids(lines, "id", postings.select("id"), count).join(
                postings, "id"
            )
        )

    even_key = partial(_even_split_key, segments=max_edits + 1)
    candidates = join_lines(
        _probe_index(lines.withColumn("probed", lit(True)), max_edits, even_key)
    )
    finished = []
    for _ in range(_MAX_RESPLITS):
        splits, count = materialize_and_count(
            _find_splits_for_skewed_keys(candidates, max_edits + 1, load)
        )
        if not count:
            break
        finished.append(candidates.join(splits, "entry", "anti"))
        candidates = join_lines(
            _probe_index(candidates.join(splits, "entry"), max_edits, _resplit_key)
        )
    return union_by_name([*finished, candidates])


def probe_shapes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment number, shift) of each substring to probe with.

    At least one unchanged segment has no more edits than segments on each side of it, which bounds the shift.
    """
    return [
        (shorter, segment, shift)
        for shorter in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shorter - shift) <= max_edits - segment
    ]


def find_selective_splits(
    lines: Sequence[str], length: int, segments: int
) -> list[int] | None:
    """Return segment boundaries from 0 to `length` that minimize the maximum number of matching pairs per segment.

    Return None if too many pairs still match, as with copies of one line that each differ at a different position.
    """
    code_points = np.array(
        [np.frombuffer(line[:length].encode("utf-32-le"), np.uint32) for line in lines]
    )
    prefix_hashes = np.pad(
        np.cumsum(combine(np.arange(length), code_points), axis=1), [(0, 0), (1, 0)]
    )

    def count_matches(start: int, end: int) -> int:
        _, counts = np.unique(
            prefix_hashes[:, end] - prefix_hashes[:, start], return_counts=True
        )
        return int(counts @ (counts - 1)) // 2

    def split_greedily(limit: int) -> list[int]:
        bounds = [0]
        for _ in range(segments - 1):
            start = bounds[-1]
            bounds.append(
                bisect_left(
                    range(length),
                    True,
                    start,
                    key=lambda end: count_matches(start, end) <= limit,
                )
            )
        return [*bounds, length]

    def is_feasible(limit: int) -> bool:
        return count_matches(*split_greedily(limit)[-2:]) <= limit

    n_pairs = len(lines) * (len(lines) - 1) // 2
    best = split_greedily(bisect_left(range(n_pairs), True, key=is_feasible))
    return (
        best
        if sum(count_matches(*segment) for segment in pairwise(best))
        < _MAX_REMAINING_PAIR_RATIO * n_pairs
        else None
    )


def _even_split_key(shorter: int, segment: int, shift: int, segments: int) -> Column:
    length = col("length").cast("long") - shorter
    start, end = (
        floor(length * bound / segments).cast("int") for bound in (segment, segment + 1)
    )
    return xxhash64(
        length, lit(segment), substring("line", start + shift + 1, end - start)
    )


def _resplit_key(shorter: int, segment: int, shift: int) -> Column:
    """Return a subkey of a skewed key. That key indexes lines of one length, so probes for other lengths are null."""
    start = col("cuts")[segment]
    end = col("cuts")[segment + 1]
    subkey = xxhash64(
        "entry", lit(segment), substring("line", start + shift + 1, end - start)
    )
    return when(col("length") - shorter == element_at("cuts", -1), subkey)


def _probe_index(
    lines: DataFrame, max_edits: int, build_key: Callable[[int, int, int], Column]
) -> DataFrame:
    """Index the `probed` lines and probe with all lines. Return `entry`, `id` and `probed` for each shared key."""
    segment_keys = array(
        *(build_key(0, segment, 0) for segment in range(max_edits + 1))
    )
    index = lines.filter("probed").select("id", explode(segment_keys).alias("entry"))
    index = index.groupBy("entry").agg(
        F.count("*").alias("listed"), F.min("id").alias("listed_id")
    )

    def build_probe(shorter: int, segment: int, shift: int) -> Column:
        is_indexed = col("probed") & lit(shorter == shift == 0)
        return struct(
            build_key(shorter, segment, shift).alias("entry"),
            is_indexed.alias("probed"),
        )

    # A line's probes include its own segments, so this single join also finds all lines indexed under the same key.
    probes = lines.select(
        "id", inline(array(*(build_probe(*shape) for shape in probe_shapes(max_edits))))
    )
    hits = skew_join_aggregate(probes, index, ["entry"]).filter(
        "listed > 1 or id != listed_id"
    )
    pair = array(
        struct("id", "probed"),
        struct(col("listed_id").alias("id"), lit(True).alias("probed")),
    )
    return (
        hits.select("entry", inline(pair))
        .groupBy("entry", "id")
        .agg(F.max("probed").alias("probed"))
    )


def _find_splits_for_skewed_keys(
    candidates: DataFrame, segments: int, load: Column
) -> DataFrame:
    """Return new split points (`cuts`) for each skewed `entry` worth re-splitting, sampling one block of its lines."""

    def choose_splits(block: pa.Table) -> Iterator[tuple[int, list[int]]]:
        if splits := find_selective_splits(
            block["line"].to_pylist(), block["listed_length"][0].as_py(), segments
        ):
            yield block["entry"][0].as_py(), splits

    sizes = candidates.groupBy("entry").agg(
        ceil(F.sum(load)).alias("blocks"), F.min("length").alias("listed_length")
    )
    skewed = materialize(sizes.filter(col("blocks") > _SKEW_THRESHOLD_BLOCKS))
    salted = candidates.join(skewed, "entry").withColumn(
        "tile", pmod(xxhash64("entry", "id"), col("blocks"))
    )
    sample_blocks = salted.filter("tile = 0").select(
        "entry", "tile", "line", "listed_length"
    )
    return map_tiles(
        sample_blocks, "entry", choose_splits, "entry long, cuts array<int>"
    )
