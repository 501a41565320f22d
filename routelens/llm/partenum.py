"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins")."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from routelens.llm.words import (
    WHITESPACE_LOWER_TABLE,
    combine,
    hash_windows,
    hash_words,
    counts_to_offsets,
    run_start_mask,
    explode_indices,
)

# Each partition of the shingle domain has three cells and produces one signature per pair of cells.
_CELLS = 3
_SUBSETS = list(combinations(range(_CELLS), _CELLS - 1))

# Use more partitions than needed to guarantee a shared signature, so a set can prune its most frequent signatures.
_SURPLUS_FACTOR = 1.3
_SURPLUS_PARTITIONS = 16


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for each text in a batch, stored as one flat array with per-text sizes."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets. Texts shorter than a shingle are padded to one; texts with no words give an empty set."""
        word_hashes, word_counts = hash_words(texts, WHITESPACE_LOWER_TABLE)
        padding = np.where(
            word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0
        )
        windows = hash_windows(
            np.insert(word_hashes, np.repeat(np.cumsum(word_counts), padding), 0),
            shingle_words,
        )
        lengths = np.maximum(word_counts + padding - shingle_words + 1, 0)
        spans = zip(counts_to_offsets(word_counts + padding).tolist(), lengths.tolist())
        sorted_shingles = np.concatenate(
            [np.sort(windows[start : start + length]) for start, length in spans]
        )
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        distinct_mask = run_start_mask(text_indices, sorted_shingles)
        return cls(
            sorted_shingles[distinct_mask],
            np.bincount(text_indices[distinct_mask], minlength=len(texts)),
        )

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        prefix_sums = np.cumsum(combine(np.array([seed]), self.shingles))
        return np.diff(
            np.insert(prefix_sums, 0, 0)[counts_to_offsets(self.sizes)]
        ).view(np.int64)


class Signatures(NamedTuple):
    """Signatures for a batch of sets (one band each), with their set indices and the number each set may prune."""

    values: np.ndarray
    owner: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Generates signatures such that any two sets with a Jaccard similarity of at least `threshold` share one.

    Sets are bucketed into bands by size, and a pair is matched in the band of its larger set. Each band hashes the
    shingle domain into partitions of three cells. A signature is a set's projection onto two cells of one partition,
    so two sets that differ by one shingle in a partition still share a signature there.

    Similar sets differ in a bounded number of shingles, which bounds the number of mismatched signatures. A set needs
    only one more signature than that bound; the rest are `spare`. This allows prefix filtering: if all sets use the
    same signature order and each prunes its last `spare`, a similar pair still keeps its first shared signature. Empty
    signatures sort last and are never generated. A set that needs them gets a single placeholder signature instead.
    """

    threshold: Fraction

    def sign(self, sets: ShingleSets, parity: int) -> Signatures:
        """Compute signatures for the even (0) or odd (1) bands. A set belongs to at most one band of each parity."""
        band, n_partitions, max_distance = self._layout(sets.sizes, parity)
        cell_offsets = _CELLS * counts_to_offsets(n_partitions)
        in_band = n_partitions > 0
        shingles = sets.shingles[np.repeat(in_band, sets.sizes)]
        sizes = sets.sizes * in_band
        cell_indices = (shingles >> np.uint64(33)).astype(np.int64) * np.repeat(
            _CELLS * n_partitions, sizes
        ) >> 31
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(
            cell_sums, np.repeat(cell_offsets[:-1], sizes) + cell_indices, shingles
        )

        cells = cell_sums.reshape(-1, _CELLS)
        projections = np.stack(
            [sum(cells[:, i] for i in subset) for subset in _SUBSETS], axis=1
        )
        partition, subset = np.nonzero(projections)
        set_indices = explode_indices(n_partitions)[0][partition]
        values = combine(
            band[set_indices] * len(_SUBSETS) + subset, projections[partition, subset]
        )

        # The first differing shingle in a partition changes two signatures, and a second can change the third.
        max_mismatches = np.minimum(2 * max_distance, max_distance + n_partitions)
        n_spare = np.bincount(set_indices, minlength=len(sizes)) - max_mismatches - 1
        sparse_sets = np.flatnonzero(in_band & (n_spare < 0))
        placeholders = combine(band[sparse_sets], np.array([1]))
        return Signatures(
            np.append(values, placeholders),
            np.append(set_indices, sparse_sets),
            np.maximum(n_spare, 0),
        )

    def _layout(
        self, sizes: np.ndarray, parity: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's band, partition count (0 if not in the band) and maximum Hamming distance to a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        growth_factor = max(2, math.ceil(1 / self.threshold))
        upper_bounds = growth_factor ** np.arange(
            math.ceil(math.log(2**31, growth_factor)) + 2
        )
        base_band = np.searchsorted(upper_bounds, sizes)
        band = base_band + (base_band + parity) % 2
        max_match_size = sizes * denominator // numerator
        in_band = (sizes > 0) & (np.searchsorted(upper_bounds, max_match_size) >= band)
        max_distance = (
            (sizes + np.minimum(max_match_size, upper_bounds[band]))
            * (denominator - numerator)
            // (denominator + numerator)
        )
        min_partitions = upper_bounds[band] * (
            (denominator - numerator) / (denominator + numerator)
        )
        n_partitions = (min_partitions * _SURPLUS_FACTOR).astype(
            np.int64
        ) + _SURPLUS_PARTITIONS
        return band, n_partitions * in_band, max_distance
