"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def shingles(text: str | None, length: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(windows(words, min(length, len(words))) if words else ())


def find_similar_pairs(
    sets: Sequence[tuple[int, frozenset]], threshold: Fraction
) -> set[tuple[int, int]]:
    return {
        (min(left_id, right_id), max(left_id, right_id))
        for (left_id, left), (right_id, right) in combinations(sets, 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def find_repeated_word_positions(
    texts: Sequence[str | None], length: int
) -> list[tuple[set[int], set[int]]]:
    """Return two sets of word positions per text: those in any repeated n-gram, and those in a previously seen one."""
    counts = Counter(
        ngram for text in texts for ngram in windows(split_words(text), length)
    )
    seen, results = set(), []
    for text in texts:
        repeated, removed = set(), set()
        for start, ngram in enumerate(windows(split_words(text), length)):
            repeated.update(range(start, start + length) if counts[ngram] > 1 else ())
            removed.update(range(start, start + length) if ngram in seen else ())
            seen.add(ngram)
        results.append((repeated, removed))
    return results


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def deduplicate_lines(
    texts: Sequence[str | None], max_edits: int, min_chars: int
) -> list[tuple]:
    """Return each deduplicated text with its counts of non-blank lines, exact duplicates and near duplicates."""

    def is_near_duplicate(line: str, other: str) -> bool:
        is_candidate = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return is_candidate and (
            Counter(line) - Counter(other)
        ).total() <= max_edits >= edit_distance(line, other)

    seen, results = set(), []
    for text in texts:
        output_lines, counts = [], Counter()
        for line in (text or "").split("\n"):
            if not split_words(line):
                output_lines.append(line)
                continue
            match_type = (
                "exact"
                if line in seen
                else (
                    "near"
                    if any(is_near_duplicate(line, other) for other in seen)
                    else "new"
                )
            )
            output_lines += [line] * (match_type == "new")
            counts[match_type] += 1
            seen.add(line)
        results.append(
            (
                text and "\n".join(output_lines),
                counts.total(),
                counts["exact"],
                counts["near"],
            )
        )
    return results


def find_benchmark_matches(
    words: Sequence, items: Iterable[tuple]
) -> tuple[set[int], set]:
    """Return the word positions and item names of all n-gram matches. Each item is (name, words, n-gram length)."""
    matched_positions, matched_names = set(), set()
    for name, item_words, length in items:
        item_ngrams = set(windows(item_words, length))
        for start, ngram in enumerate(windows(words, length)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + length))
                matched_names.add(name)
    return matched_positions, matched_names


def least_capacity(sizes: Sequence[int], num_partitions: int) -> int:
    """Return the minimum size of the largest partition, using dynamic programming over all contiguous splits."""
    prefix_sums = [sum(sizes[:end]) for end in range(len(sizes) + 1)]
    best = prefix_sums
    for _ in range(num_partitions - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return best[-1]


def spans_to_positions(spans: Iterable[dict]) -> set[int]:
    return {
        position for span in spans for position in range(span["start"], span["end"])
    }
