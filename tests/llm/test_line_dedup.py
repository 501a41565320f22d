from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from routelens.llm import queries
from routelens.llm.edit_distance import banded_distance
from routelens.llm.line_dedup import remove_repeated_lines
from routelens.llm.segment_index import build_candidate_lists, find_selective_splits
from routelens.plans.parameters import create_parameter_df
from tests.llm.brute_force import edit_distance, deduplicate_lines
from tests.llm.samples import collect_rows, random_text, read_parquet_rows, table


def add_typos(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def fill_template(rng: random.Random, template: str, field_length: int = 9) -> str:
    fields = (
        "".join(rng.choices("0123456789abcdé😀", k=field_length))
        for _ in range(template.count("{}"))
    )
    return template.format(*fields)


def extract_dedup_results(rows: list[dict]) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: row["doc_id"])
    return [
        (row["text"], row["n_lines"], row["n_exact_repeats"], row["n_near_repeats"])
        for row in sorted_rows
    ]


@settings(max_examples=1000, deadline=None)
@given(st.text("abé", max_size=25), st.integers(0, 6), st.integers(0, 5), st.integers())
def test_banded_distance_matches_edit_distance_up_to_limit(line, edits, limit, seed):
    edited_line = add_typos(random.Random(seed), line, edits)
    assert banded_distance(line, edited_line, limit) == min(
        edit_distance(line, edited_line), limit + 1
    )


@pytest.mark.parametrize(
    ("max_edits", "chars_per_block"), [(2, 4_000), (3, 1_000_000), (0, 1_000_000)]
)
def test_line_dedup_matches_brute_force(spark, max_edits, chars_per_block):
    rng = random.Random(max_edits)
    pool = [random_text(rng, rng.randint(1, 5)) for _ in range(12)] + ["", " \t", "ok"]
    pool += [f"posted in the forum by {random_text(rng, 1)}" for _ in range(12)]
    texts = [
        "\n".join(add_typos(rng, rng.choice(pool), rng.randint(0, 4)) for _ in range(6))
        for _ in range(70)
    ]
    texts += [None, "", "\n\n"]
    deduplicated_df = remove_repeated_lines(
        table(spark, enumerate(texts)), max_edits, 8, chars_per_block=chars_per_block
    )
    assert extract_dedup_results(collect_rows(deduplicated_df)) == deduplicate_lines(
        texts, max_edits, 8
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_templated_line_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    templates = ["your parcel has the number {}", "{} wrote this in reply to {}"]
    texts = [fill_template(rng, template) for template in templates for _ in range(120)]
    texts += [add_typos(rng, rng.choice(texts), rng.randint(1, 3)) for _ in range(400)]
    rng.shuffle(texts)
    deduplicated_df = remove_repeated_lines(
        table(spark, enumerate(texts)), max_edits, chars_per_block=10_000
    )
    assert extract_dedup_results(collect_rows(deduplicated_df)) == deduplicate_lines(
        texts, max_edits, 20
    )


def test_candidate_lists_stay_small_for_templated_lines(spark):
    rng = random.Random(0)
    lines = [
        fill_template(
            rng, "thank you, your parcel has the number {}", rng.randint(9, 11)
        )
        for _ in range(3_000)
    ]
    lines_df = create_parameter_df(
        spark, enumerate(lines), "id long, line string"
    ).withColumn("length", length("line"))
    sizes_df = (
        build_candidate_lists(lines_df, 2, load=lit(1 / 100)).groupBy("entry").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 200


def test_splits_fall_within_variable_part_of_lines():
    lines = [f"page {number:03x} of the archive" for number in range(16**3)]
    assert find_selective_splits(lines, 23, 3) == [0, 6, 7, 23]


@pytest.mark.parametrize(
    "lines", [["a" * 30], ["a" * pos + "b" + "a" * (29 - pos) for pos in range(30)]]
)
def test_returns_no_splits_when_selectivity_is_too_low(lines):
    assert find_selective_splits(lines, 30, 3) is None


def test_handles_long_texts_and_null_or_duplicate_ids(spark):
    long_line = random_text(random.Random(0), 40_000)
    many_lines = "\n".join(map(str, range(30_000)))
    rows = [
        (None, "a\nb"),
        (1, "a"),
        (1, "a"),
        (2, "c\na"),
        (2, long_line),
        (3, f"x{long_line}y\nd"),
        (4, many_lines),
    ]
    texts = [
        row["text"] for row in collect_rows(remove_repeated_lines(table(spark, rows)))
    ]
    assert sorted(texts) == [many_lines, "a", "a", "b", "c", "d", long_line]


def test_query_matches_brute_force(spark, small_dataset):
    texts = [
        text
        for _, text in sorted(
            read_parquet_rows(small_dataset, "documents", "doc_id", "text")
        )
    ]
    actual_rows = queries.deduplicated_lines(spark, small_dataset).toArrow().to_pylist()
    assert extract_dedup_results(actual_rows) == deduplicate_lines(texts, 2, 20)
