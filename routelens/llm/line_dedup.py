"""Exact and fuzzy line deduplication using a segment-partition edit distance join.

Exact duplicates are collapsed first. The segment index then generates candidates among the distinct lines, which are
verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from routelens.llm.edit_distance import banded_distance
from routelens.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    join_results,
    bind_once,
    document_key,
    select_keyed_texts,
    written_steps,
)
from routelens.llm.segment_index import build_candidate_lists
from routelens.llm.tiles import assign_tiles, map_tiles
from routelens.llm.words import NON_WHITESPACE_PATTERN
from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import materialize

# Fixed overhead added to each line's length when sizing blocks. Limits the number of short lines per block.
_LINE_WEIGHT = 500
_CHARACTER_CLASSES = 32


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    chars_per_block: int = 1_000_000,
) -> DataFrame:
    """Remove lines within `max_edits` edits of an earlier line in the same document or in one with a lower id.

    Text is split on line feeds, and an edit inserts, deletes or replaces a code point. Lines are never truncated.
    Lines shorter than `min_chars` characters only match exact duplicates, and blank lines are always kept. The earlier
    line may itself be removed. Adds `n_lines` (the non-blank line count) and the removed line counts
    `n_exact_repeats` and `n_near_repeats`.

    Null and empty texts are unchanged. Null ids sort last, and ties on id are broken by the text hash. Rows with the
    same id and text are treated as one document and all get the same result.

    A task compares at most two blocks of about `chars_per_block` characters at a time.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    texts = select_keyed_texts(docs, id_column, text_column)
    lines = texts.select(
        *DOCUMENT_KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    first_seen = lines.filter(col("line").rlike(NON_WHITESPACE_PATTERN)).groupBy("line")
    first_seen = first_seen.agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS, "number")).alias("place")
    )
    with written_steps(docs.sparkSession) as persist:
        distinct_lines = materialize(
            first_seen.withColumns(
                {"id": monotonically_increasing_id(), "length": length("line")}
            )
        )
        load = (col("length") + _LINE_WEIGHT) / chars_per_block
        candidates = build_candidate_lists(
            distinct_lines.filter(col("length") >= min_chars), max_edits, load
        )
        near_duplicates = _find_near_duplicate_lines(
            candidates, max_edits, load
        ).withColumn("near", lit(True))
        flagged = distinct_lines.select("id", "place.*").join(
            near_duplicates, "id", "left"
        )
        keep_indices = collect_list(when(col("near").isNull(), col("number")))
        results = persist(
            flagged.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                keep_indices.alias("kept"), count("near").alias("n_near")
            )
        )

    def build_columns(result: Column) -> dict[str, Column]:
        keep_indices = coalesce(result["kept"], array())
        n_near = coalesce(result["n_near"], lit(0))
        line_array = split(text_column, "\n")
        n_lines = coalesce(
            array_size(
                F.filter(line_array, lambda line: line.rlike(NON_WHITESPACE_PATTERN))
            ),
            lit(0),
        ).cast("long")
        return {
            text_column: bind_once(
                line_array, lambda doc_lines: _join_lines(doc_lines, keep_indices)
            ),
            "n_lines": n_lines,
            "n_exact_repeats": n_lines - size(keep_indices) - n_near,
            "n_near_repeats": n_near,
        }

    return join_results(
        docs, document_key(id_column, text_column), results, build_columns
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, load: Column
) -> DataFrame:
    """Return the `id` of each line that is within `max_edits` edits of an earlier line.

    Each line is first compared with the earliest line in its index entry, which resolves large groups of near
    duplicates at linear cost. Only the unmatched lines are then compared with the entry's other lines.
    """

    @arrow_udf("boolean")
    def is_near_duplicate(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(left_lines.to_pylist(), right_lines.to_pylist(), strict=True)
        return pa.array(
            [banded_distance(*pair, max_edits) <= max_edits for pair in pairs],
            pa.bool_(),
        )

    earliest = candidates.groupBy("entry").agg(
        F.min(struct("place", "line")).alias("first"), count("*").alias("lines")
    )
    later_lines = skew_join_aggregate(candidates, earliest, ["entry"]).filter(
        "place != first.place"
    )
    later_lines = materialize(
        later_lines.withColumn("settled", is_near_duplicate("line", "first.line")).drop(
            "first"
        )
    )

    # The index only guarantees that the shorter line of a pair is listed, and either line may be the earlier one.
    probe_flags = {
        "listed": col("probed"),
        "probing": ~col("settled"),
        "probed": lit(True),
    }
    tiles = assign_tiles(
        later_lines.filter("lines > 2").withColumns(probe_flags), "entry", "id", load
    )
    tile_matches = map_tiles(
        tiles,
        "entry",
        partial(_find_near_duplicates_in_tile, max_edits=max_edits),
        "id long",
    )
    return later_lines.filter("settled").select("id").union(tile_matches).distinct()


def _find_near_duplicates_in_tile(
    tile: pa.Table, max_edits: int
) -> Iterator[tuple[int]]:
    """Yield near-duplicate line ids. Prefilters pairs by character histogram, as an edit changes at most two counts."""
    rows = sorted(tile.to_pylist(), key=lambda row: tuple(row["place"].values()))
    char_classes = (
        np.frombuffer(row["line"].encode("utf-32-le"), np.uint32) % _CHARACTER_CLASSES
        for row in rows
    )
    histograms = np.array(
        [np.bincount(line, minlength=_CHARACTER_CLASSES) for line in char_classes],
        np.int32,
    )
    is_probed, is_listed = (
        np.array([row[flag] for row in rows]) for flag in ("probed", "listed")
    )
    for i, row in enumerate(rows):
        if row["probing"]:
            earlier = np.flatnonzero(is_probed[:i] & (is_listed[:i] | row["listed"]))
            candidates = earlier[
                np.abs(histograms[earlier] - histograms[i]).sum(axis=1) <= 2 * max_edits
            ]
            if any(
                banded_distance(row["line"], rows[j]["line"], max_edits) <= max_edits
                for j in candidates
            ):
                yield (row["id"],)


def _join_lines(lines: Column, keep_indices: Column) -> Column:
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(NON_WHITESPACE_PATTERN), i))
    )
    return array_join(
        transform(
            sort_array(concat(keep_indices, blank_indices)), lambda i: get(lines, i)
        ),
        "\n",
    )
