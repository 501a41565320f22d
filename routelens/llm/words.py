"""Vectorized word tokenization and hashing over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Translation tables for `bytes.translate` that map every word delimiter to a space.
_BYTES = [bytes([code]) for code in range(256)]
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

# Per-word arrays use many times the memory of the text, so batches are processed in chunks of about this size.
_CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")), lit(0)).cast(
        "long"
    )


def iter_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges for chunks of about `_CHUNK_BYTES`, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _CHUNK_BYTES
    )
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)])


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks based on the byte size of its `text` column."""
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in iter_chunk_bounds(batch["text"])
            if end > start
        )


def translate_and_concat(
    texts: pa.Array, translation_table: bytes
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a space after each, and return the translated bytes and the text offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return (
        padded.buffers()[2][: offsets[-1]].to_pybytes().translate(translation_table),
        offsets,
    )


def word_bounds(translated: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in a translated text."""
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(translated, np.uint8) != ord(" "), prepend=False, append=False
        )
    )
    return boundaries[0::2], boundaries[1::2]


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text."""
    translated, offsets = translate_and_concat(texts, translation_table)
    starts, ends = word_bounds(translated)
    uint64_view = np.ndarray(len(translated), "<u8", translated + bytes(8), strides=1)
    lengths = ends - starts
    hashes = combine(
        lengths, uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )

    long_word_idx = np.flatnonzero(lengths > 8)
    parent_idx, block_idx = explode_indices((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[parent_idx]
    byte_offset = 8 * (block_idx + 1)
    blocks = (
        uint64_view[starts[word_idx] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
    )
    np.add.at(hashes, word_idx, combine(-byte_offset, blocks))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive values."""
    return fold_windows(hashes, window_size, combine)


def fold_windows(values: np.ndarray, window_size: int, merge_fn) -> np.ndarray:
    """Reduce each sliding window by repeatedly merging two smaller windows, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge_fn(values[:-step], values[step:])
        current_size += step
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    mixed = first.astype(np.uint64, copy=False) * _GOLDEN + second.astype(
        np.uint64, copy=False
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - counts_to_offsets(counts)[parent_idx],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of identical rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
