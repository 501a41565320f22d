"""Exact substring deduplication with a sparse suffix array.

Each window of `min_words` words selects a minimiser: its n-gram of `anchor_words` words with the lowest hash.
Identical windows select the same one, so only the suffixes that start at minimisers are needed, a few percent of all.
Spark sorts them; comparing adjacent suffixes gives each match's extent to the right, and it is then extended left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    posexplode,
    struct,
    when,
)

from routelens.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    join_results,
    document_key,
    select_keyed_texts,
    written_steps,
)
from routelens.llm.spans import (
    remove_spans,
    merge_spans,
    spans_or_empty,
    count_span_words,
)
from routelens.llm.words import (
    WHITESPACE_TABLE,
    to_list_array,
    combine,
    fold_windows,
    hash_windows,
    hash_words,
    chunk_batches,
    counts_to_offsets,
    run_start_mask,
    explode_indices,
)
from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import materialize, release

_SUFFIX_SCHEMA = (
    "anchor long, after binary, doc long, variant long, position long, before binary"
)
_MATCH_SCHEMA = (
    "doc long, variant long, start long, end long, is_copy boolean, open_window long"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages of at least `min_words` words that occur earlier in the same document or in one with a lower id.

    Words are split on ASCII whitespace and compared exactly, by hash. Texts of any length are searched in full,
    and no repeat is missed for any `anchor_words`, which defaults to a third of `min_words`. Adds these columns:

    - `repeated_spans`, `n_repeated_words` and `has_repeats`: the words in any occurrence of a repeated passage;
    - `removed_spans` and `n_removed_words`: the words in occurrences after the first, which are removed from the text.

    Null, empty and short texts are unchanged. Rows with a null id sort last, and the text hash breaks ties between rows
    with the same id. Rows with the same id and text are treated as one document and all get the same result.
    """
    suffixes = _SparseSuffixes(
        min_words, max(1, min_words // 3) if anchor_words is None else anchor_words
    )
    texts = select_keyed_texts(docs, id_column, text_column)
    with written_steps(docs.sparkSession) as persist_result:
        candidates = texts.join(
            _find_repeated_anchors(texts, suffixes).hint("shuffle_hash"),
            DOCUMENT_KEY_COLUMNS,
        )
        suffix_array = candidates.mapInArrow(suffixes.cut, _SUFFIX_SCHEMA).orderBy(
            "anchor", "after", *DOCUMENT_KEY_COLUMNS, "position"
        )
        matches = _resolve_boundary_windows(
            materialize(suffix_array.mapInArrow(suffixes.match, _MATCH_SCHEMA))
        )
        span = struct("start", "end")
        spans = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            merge_spans(collect_list(span)).alias("repeated"),
            merge_spans(collect_list(when(col("is_copy"), span))).alias("removed"),
        )
        spans = persist_result(spans)

    def build_output_columns(doc_spans: Column) -> dict[str, Column]:
        return {
            text_column: remove_spans(
                col(text_column), doc_spans["removed"], WHITESPACE_TABLE
            ),
            "has_repeats": doc_spans.isNotNull(),
            "n_repeated_words": count_span_words(doc_spans["repeated"]),
            "n_removed_words": count_span_words(doc_spans["removed"]),
            "repeated_spans": spans_or_empty(doc_spans["repeated"]),
            "removed_spans": spans_or_empty(doc_spans["removed"]),
        }

    return join_results(
        docs, document_key(id_column, text_column), spans, build_output_columns
    )


def _find_repeated_anchors(texts: DataFrame, suffixes: _SparseSuffixes) -> DataFrame:
    """Return, per document, the indices of minimisers that repeat in the corpus. Only their suffixes can match."""
    anchors = materialize(
        texts.mapInArrow(
            suffixes.list_anchors, "doc long, variant long, anchors array<long>"
        )
    )
    occurrences = anchors.select(
        *DOCUMENT_KEY_COLUMNS, posexplode("anchors").alias("number", "anchor")
    )
    repeated_anchors = (
        occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    anchor_indices = (
        skew_join_aggregate(occurrences, repeated_anchors, ["anchor"])
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set("number").alias("numbers"))
    )
    anchor_indices = materialize(anchor_indices)
    release(anchors)
    return anchor_indices


def _resolve_boundary_windows(matches: DataFrame) -> DataFrame:
    """Find repeated windows across the suffix array's batch boundaries. A batch emits each such window at most once."""
    by_window_hash = Window.partitionBy("open_window")
    location = struct(*DOCUMENT_KEY_COLUMNS, "start")
    first = F.min(location).over(by_window_hash)
    last = F.max(location).over(by_window_hash)
    boundary_matches = matches.filter("open_window is not null").withColumns(
        {"is_copy": location != first, "recurs": first != last}
    )
    return matches.filter("open_window is null").unionByName(
        boundary_matches.filter("recurs").drop("recurs")
    )


class _Minimisers(NamedTuple):
    """The minimisers of a batch of texts, with the first and last window that selected each, as indices into `words`."""

    words: np.ndarray
    text_start: np.ndarray
    per_text: np.ndarray
    anchor: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


@dataclass(frozen=True)
class _SparseSuffixes:
    """Executor-side functions that build and match the sparse suffixes.

    A suffix is stored as the hash of its first words (`anchor`) plus 32-bit codes of the words `after` and, in reverse,
    `before` them, up to the bounds of the windows that selected it. Longer matches are chains of these local matches.
    """

    min_words: int
    anchor_words: int

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be from 1 to min_words")

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            minimisers = self._minimisers(chunk["text"])
            yield chunk.select(DOCUMENT_KEY_COLUMNS).append_column(
                "anchors", to_list_array(minimisers.anchor, minimisers.per_text)
            )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes that start at the minimisers whose indices are in the `numbers` column."""
        for chunk in chunk_batches(batches):
            minimisers = self._minimisers(chunk["text"])
            text_idx, _ = explode_indices(chunk["numbers"].value_lengths().to_numpy())
            selected = (
                counts_to_offsets(minimisers.per_text)[text_idx]
                + chunk["numbers"].flatten().to_numpy()
            )
            position = minimisers.position[selected]
            codes = minimisers.words.astype(np.uint32)
            anchor_end = position + self.anchor_words
            yield pa.record_batch(
                {
                    "anchor": minimisers.anchor[selected],
                    "after": _pack_code_sequences(
                        codes,
                        anchor_end,
                        minimisers.last_window[selected] + self.min_words - anchor_end,
                        1,
                    ),
                    **{
                        name: chunk[name].take(text_idx)
                        for name in DOCUMENT_KEY_COLUMNS
                    },
                    "position": position - minimisers.text_start[text_idx],
                    "before": _pack_code_sequences(
                        codes,
                        position - 1,
                        position - minimisers.first_window[selected],
                        -1,
                    ),
                }
            )

    def match(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans around the sorted suffixes, one batch at a time.

        A batch's first and last anchor may continue in other batches, and a hot anchor spans many. The first
        occurrences of their windows are therefore also emitted, with the window hash in `open_window`.
        """
        for batch in batches:
            yield from self._match_batch(batch)

    def _match_batch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        context_words = self.min_words - self.anchor_words
        anchor, doc, variant, position = (
            batch[name].to_numpy()
            for name in ("anchor", *DOCUMENT_KEY_COLUMNS, "position")
        )
        (after, after_length), (before, before_length) = _to_padded_matrix(
            batch["after"], context_words
        ), _to_padded_matrix(batch["before"], context_words)

        def build_span_batch(
            rows,
            start,
            last_start,
            is_copy: bool,
            open_window: np.ndarray | None = None,
        ) -> pa.RecordBatch:
            hashes = (
                pa.nulls(len(rows), pa.int64())
                if open_window is None
                else open_window.view(np.int64)
            )
            values = [
                doc[rows],
                variant[rows],
                start,
                last_start + self.min_words,
                np.full(len(rows), is_copy),
                hashes,
            ]
            return pa.record_batch(
                values,
                [*DOCUMENT_KEY_COLUMNS, "start", "end", "is_copy", "open_window"],
            )

        lcp = np.append(
            0, np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(axis=1)
        )
        lcp[run_start_mask(anchor)] = -1
        corpus_order = np.lexsort([position, variant, doc])
        corpus_order = corpus_order[
            run_start_mask(*(key[corpus_order] for key in (doc, variant, position)))
        ]
        is_boundary = (anchor == anchor[0]) | (anchor == anchor[-1])
        left_hash = _prefix_hashes(anchor, before)
        right_hash = _prefix_hashes(anchor, after)

        repeat_mask, copy_mask = np.zeros((2, len(batch), context_words + 1), bool)
        for left in range(context_words + 1):
            right = context_words - left
            rows = corpus_order[
                ((before_length >= left) & (after_length >= right))[corpus_order]
            ]
            lcp_interval = np.cumsum(lcp < right)
            _, first_idx, window_ids, counts = np.unique(
                combine(lcp_interval[rows], left_hash[left][rows]), True, True, True
            )
            repeat_mask[rows, left] = counts[window_ids] > 1
            copy_mask[rows, left] = rows != rows[first_idx[window_ids]]
            if len(rows := rows[first_idx][is_boundary[rows[first_idx]]]):
                start = position[rows] - left
                yield build_span_batch(
                    rows,
                    start,
                    start,
                    False,
                    combine(left_hash[left][rows], right_hash[right][rows]),
                )

        for mask, is_copy in ((repeat_mask & ~copy_mask, False), (copy_mask, True)):
            rows = np.flatnonzero(mask.any(axis=1))
            min_left = mask[rows].argmax(axis=1)
            max_left = context_words - mask[rows, ::-1].argmax(axis=1)
            yield build_span_batch(
                rows, position[rows] - max_left, position[rows] - min_left, is_copy
            )

    def _minimisers(self, texts: pa.Array) -> _Minimisers:
        words, word_counts = hash_words(texts, WHITESPACE_TABLE)
        anchors = hash_windows(words, self.anchor_words).view(np.int64)
        # Store the position in the low 32 bits of the rank, so ties resolve to the leftmost anchor.
        ranks = anchors >> 32 << 32 | np.arange(len(anchors))
        min_ranks = fold_windows(
            ranks, self.min_words - self.anchor_words + 1, np.minimum
        )
        text_start = counts_to_offsets(word_counts)
        text_idx, window_start = explode_indices(
            np.maximum(word_counts - self.min_words + 1, 0)
        )
        window_start += text_start[text_idx]
        selected_positions = min_ranks[window_start] & 0xFFFFFFFF
        first_idx = np.flatnonzero(run_start_mask(selected_positions))
        last_idx = first_idx + np.diff(first_idx, append=len(selected_positions)) - 1
        per_text = np.bincount(text_idx[first_idx], minlength=len(texts))
        position = selected_positions[first_idx]
        return _Minimisers(
            words,
            text_start,
            per_text,
            anchors[position],
            position,
            window_start[first_idx],
            window_start[last_idx],
        )


def _pack_code_sequences(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> pa.Array:
    """Pack slices of `codes` with the given starts and lengths, read in `direction`, into a binary column."""
    sequence_idx, step = explode_indices(lengths)
    offsets = (codes.itemsize * counts_to_offsets(lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(codes[starts[sequence_idx] + direction * step]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _to_padded_matrix(sequences: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack code sequences into a zero-padded matrix, one per row, and return it with their lengths."""
    sequences = sequences.cast(pa.binary())
    offsets = np.frombuffer(sequences.buffers()[1], np.int32)[
        sequences.offset : sequences.offset + len(sequences) + 1
    ]
    matrix = np.zeros((len(sequences), width), np.uint32)
    lengths = np.diff(offsets) // matrix.itemsize
    matrix[explode_indices(lengths)] = np.frombuffer(
        sequences.buffers()[2][offsets[0] : offsets[-1]], np.uint32
    )
    return matrix, lengths


def _prefix_hashes(seed: np.ndarray, matrix: np.ndarray) -> list[np.ndarray]:
    """Return the per-row prefix hashes for every prefix length, from zero columns to all of them."""
    hashes = [seed]
    for column in matrix.T:
        hashes.append(combine(hashes[-1], column))
    return hashes
