from __future__ import annotations

import random

import pytest

from routelens.llm import queries
from routelens.llm.suffix_dedup import remove_repeated_passages
from tests.llm.brute_force import (
    spans_to_positions,
    find_repeated_word_positions,
    split_words,
)
from tests.llm.samples import (
    collect_rows,
    random_text,
    apply_word_edits,
    read_parquet_rows,
    table,
)


def assert_matches_brute_force(
    actual_rows: list[dict], texts: list[str | None], min_words: int
) -> None:
    sorted_rows = sorted(actual_rows, key=lambda row: row["doc_id"])
    for row, text, (repeated, removed) in zip(
        sorted_rows, texts, find_repeated_word_positions(texts, min_words), strict=True
    ):
        assert (
            spans_to_positions(row["repeated_spans"]),
            spans_to_positions(row["removed_spans"]),
        ) == (repeated, removed)
        assert (row["n_repeated_words"], row["n_removed_words"]) == (
            len(repeated),
            len(removed),
        )
        assert row["has_repeats"] == bool(repeated)
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        assert removed or row["text"] == text


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "batch_rows"),
    [(12, None, 7), (9, 2, 10_000), (9, 9, 500)],
)
def test_spans_match_brute_force(spark, settings, min_words, anchor_words, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(min_words)
    passage = random_text(rng, 20)
    long_text = random_text(rng, 200_000)
    variants = (apply_word_edits(rng, passage, i % 2) for i in range(60))
    texts = [
        f"{random_text(rng, rng.randint(0, 9), 3)}\n{variant}\t{random_text(rng, 9, 3)}"
        for variant in variants
    ]
    texts += [random_text(rng, rng.randint(0, 60), vocabulary=2) for _ in range(20)]
    texts += [long_text, long_text[-150:], None, "", "ho " * 40, "é ü " * 20]
    deduplicated_df = remove_repeated_passages(
        table(spark, enumerate(texts)), min_words, anchor_words
    )
    assert_matches_brute_force(collect_rows(deduplicated_df), texts, min_words)


def test_handles_null_and_duplicate_ids(spark):
    docs_df = table(
        spark,
        [
            (None, "a b c"),
            (1, "x a b c"),
            (1, "x a b c"),
            (2, "y\na  b c z"),
            (2, "a b"),
        ],
    )
    texts = [
        row["text"]
        for row in collect_rows(remove_repeated_passages(docs_df, min_words=3))
    ]
    assert sorted(texts) == ["", "a b", "x a b c", "x a b c", "y\n z"]


def test_query_matches_brute_force(spark, dataset):
    texts = [
        text
        for _, text in sorted(read_parquet_rows(dataset, "documents", "doc_id", "text"))
    ]
    assert_matches_brute_force(
        queries.repeated_passages(spark, dataset).toArrow().to_pylist(), texts, 50
    )
