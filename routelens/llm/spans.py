"""Utilities for word spans, stored as arrays of zero-based, half-open (start, end) intervals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from routelens.llm.rows import bind_once
from routelens.llm.words import word_bounds

SPANS_TYPE = "array<struct<start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted. Null input returns an empty array.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return spans_or_empty(bind_once(bounds, merge_sorted))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def count_span_words(spans: Column) -> Column:
    """Count the words in merged spans. Null input returns 0."""
    return aggregate(
        spans_or_empty(spans),
        lit(0).cast("long"),
        lambda n, span: n + span["end"] - span["start"],
    )


def remove_spans(text: Column, spans: Column, alphabet: bytes) -> Column:
    """Remove each merged span from the text, from the start of its first word to the end of its last.

    Surrounding delimiters are preserved, so words are never concatenated. Texts without spans aren't sent to Python.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
        rows = zip(
            texts.cast(pa.binary()).to_pylist(), spans_per_text.to_pylist(), strict=True
        )
        cleaned_texts = [
            raw and _remove_spans_from_bytes(raw, row_spans, alphabet)
            for raw, row_spans in rows
        ]
        return pa.array(cleaned_texts, pa.binary()).view(pa.string())

    return coalesce(remove_spans_udf(when(size(spans) > 0, text), spans), text)


def spans_to_byte_ranges(
    text: bytes, spans: Sequence[tuple[int, int]], alphabet: bytes
) -> list[tuple[int, int]]:
    """Return the byte offsets at which each span's first word starts and its last word ends."""
    starts, ends = word_bounds(text.translate(alphabet))
    return [(starts[start], ends[end - 1]) for start, end in spans]


def remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Remove merged spans given their `spans_to_byte_ranges` output. Unlike `remove_spans`, this needs no UDF."""

    def remove_ranges(raw: Column) -> Column:
        starts = array_prepend(ranges["end"], lit(0).cast("long"))
        ends = array_append(ranges["start"], length(raw).cast("long"))
        fragments = zip_with(
            starts,
            ends,
            lambda start, end: substr(raw, start + 1, end - start).cast("string"),
        )
        return array_join(fragments, "")

    return when(
        size(ranges) > 0, bind_once(text.cast("binary"), remove_ranges)
    ).otherwise(text)


def _remove_spans_from_bytes(text: bytes, spans: list[dict], alphabet: bytes) -> bytes:
    ranges = spans_to_byte_ranges(
        text, [(span["start"], span["end"]) for span in spans], alphabet
    )
    bounds = [0, *chain.from_iterable(ranges), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[0::2], bounds[1::2], strict=True)
    )
