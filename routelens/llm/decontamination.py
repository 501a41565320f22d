"""Detect and remove benchmark contamination by streaming documents through a suffix automaton."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from routelens.llm.rows import (
    join_results,
    limit_arrow_batches,
    select_named,
    unused_column_prefix,
    written_steps,
)
from routelens.llm.spans import (
    ARROW_SPANS_TYPE,
    spans_to_byte_ranges,
    remove_byte_ranges,
    merge_spans,
    count_span_words,
)
from routelens.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from routelens.llm.words import ALPHANUMERIC_LOWER_TABLE
from routelens.plans.columns import union_by_name, with_column_once
from routelens.plans.scratch import materialize

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": ARROW_SPANS_TYPE,
        "byte_ranges": ARROW_SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)
# Merge function for each array field, applied after concatenating the results of multiple passes.
_MERGE_FUNCTIONS = {
    "spans": merge_spans,
    "byte_ranges": merge_spans,
    "item_ids": array_distinct,
}

_Scanner = Callable[[str], Column]


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a `benchmark` that has `item_id` and `text` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match with an item is
    a hit if it reaches `min_words` words or the fraction `min_coverage` of the item's words, whichever is smaller.

    Each row is evaluated only on its full text, so null IDs and duplicate rows are allowed. Null and empty texts have no
    words, and such items never match. Duplicate item IDs are reported once; items with null IDs match but aren't listed.

    Each pass sends about `bytes_per_pass` of the benchmark to the tasks, without shuffling the corpus. A larger benchmark
    needs extra passes, which rescan the corpus and materialize only their hits, plus one join to merge those hits back.
    """

    benchmark: DataFrame
    min_words: int = 10
    min_coverage: float = 1.0
    text_column: str = "text"
    bytes_per_pass: int = 2_000_000

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be at least 1, and min_coverage above 0 and at most 1"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, the merged `hit_spans`, their word count `n_hit`, and `item_ids` as sorted strings."""
        scanned_docs, result_column = self._scan(docs)
        result = col(result_column)
        columns = {
            "n_words": result["n_words"],
            "n_hit": count_span_words(result["spans"]),
            "hit_spans": result["spans"],
            "item_ids": sort_array(result["item_ids"]),
        }
        return scanned_docs.withColumns(columns).drop(result_column)

    def remove(self, docs: DataFrame, max_hit_ratio: float = 0.5) -> DataFrame:
        """Remove hit spans from each text, and drop documents whose fraction of hit words exceeds `max_hit_ratio`."""
        scanned_docs, result_column = self._scan(docs)
        result = col(result_column)
        filtered_docs = scanned_docs.where(
            count_span_words(result["spans"]) <= result["n_words"] * max_hit_ratio
        )
        cleaned_text = remove_byte_ranges(col(self.text_column), result["byte_ranges"])
        return filtered_docs.withColumn(self.text_column, cleaned_text).drop(
            result_column
        )

    def _scan(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Add a column with the merged results of all passes. Return the DataFrame and that column's name."""
        limit_arrow_batches(docs.sparkSession)
        result_column = unused_column_prefix(docs)
        num_passes, scanners = self._scanners()
        scanned_docs = with_column_once(
            docs, result_column, next(scanners)(self.text_column)
        )
        if num_passes == 1:
            return scanned_docs, result_column

        join_key = {"digest": sha2(self.text_column, 256)}
        texts = select_named(docs, **join_key, text=col(self.text_column))
        with written_steps(docs.sparkSession) as materialize_result:
            hits = union_by_name(
                materialize(_find_contaminated_texts(texts, scanner))
                for scanner in scanners
            )
            hits = materialize_result(
                hits.groupBy("digest").agg(
                    *(
                        flatten(collect_list(field)).alias(field)
                        for field in _MERGE_FUNCTIONS
                    )
                )
            )

        def merge_results(extra_hits: Column) -> dict[str, Column]:
            result = col(result_column)
            for field, merge in _MERGE_FUNCTIONS.items():
                result = result.withField(
                    field, merge(concat(col(result_column)[field], extra_hits[field]))
                )
            return {
                result_column: when(extra_hits.isNotNull(), result).otherwise(
                    col(result_column)
                )
            }

        return join_results(scanned_docs, join_key, hits, merge_results), result_column

    def _scanners(self) -> tuple[int, Iterator[_Scanner]]:
        """Return the number of passes and one scanner per pass. Each benchmark shard is collected lazily."""
        items = self.benchmark.select(
            col("item_id").cast("string"), col("text").cast("binary")
        )
        items = items.dropna(subset="text").distinct()
        num_passes = (
            1
            + (items.agg(F.sum(length("text"))).first()[0] or 0) // self.bytes_per_pass
        )
        min_coverage = Fraction(self.min_coverage).limit_denominator(1_000_000)
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_passes))
        shards = (
            items.where(shard_id == pass_index).toArrow()
            for pass_index in range(num_passes)
        )
        return num_passes, (
            _build_scanner(shard, self.min_words, min_coverage) for shard in shards
        )


def _find_contaminated_texts(texts: DataFrame, scanner: _Scanner) -> DataFrame:
    """Run one pass and return one row per distinct text with at least one hit."""
    scan_results = with_column_once(texts, "found", scanner("text")).select(
        "digest", "found.*"
    )
    return (
        scan_results.where(size("spans") > 0)
        .select("digest", *_MERGE_FUNCTIONS)
        .dropDuplicates(["digest"])
    )


def _build_scanner(shard: pa.Table, min_words: int, min_coverage: Fraction) -> _Scanner:
    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_for_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenized_items = (
            (row["item_id"], _tokenize(row["text"])) for row in shard.to_pylist()
        )
        automaton = SuffixAutomaton(
            [
                BenchmarkItem(
                    item_id,
                    words,
                    max(1, min(min_words, math.ceil(min_coverage * len(words)))),
                )
                for item_id, words in tokenized_items
            ]
        )
        for texts in batches:
            results = []
            for text in texts.cast(pa.binary()):
                words = _tokenize(text_bytes := text.as_py() or b"")
                spans, item_ids = automaton.scan(words)
                byte_ranges = spans and spans_to_byte_ranges(
                    text_bytes, spans, ALPHANUMERIC_LOWER_TABLE
                )
                results.append(
                    (len(words), spans, byte_ranges, list(item_ids - {None}))
                )
            yield pa.array(results, _SCAN_RESULT_TYPE)

    return scan_for_items


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(ALPHANUMERIC_LOWER_TABLE).split()
