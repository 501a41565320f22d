from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routelens.llm import queries
from routelens.llm.decontamination import Decontaminator
from routelens.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.comparing import assert_tables_equal
from tests.llm.brute_force import find_benchmark_matches
from tests.llm.samples import collect_rows, random_text, run_reference_sql, table

# The benchmark items are synthetic test data.
QUESTION = "Which river runs past the old mill at the foot of Mount Ämber?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Say: seven"),
    (9, "Say: seven"),
    (None, "no name"),
    (3, None),
    (4, "?!"),
]
FILLER = "one two three four five six seven eight nine ten eleven twelve"
WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=20)


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(WORDS_STRATEGY, st.integers(1, 6)), max_size=5), WORDS_STRATEGY
)
def test_automaton_matches_brute_force(item_specs, words):
    items = [BenchmarkItem(name, *spec) for name, spec in enumerate(item_specs)]
    spans, names = SuffixAutomaton(items).scan(words)
    assert (
        {position for start, end in spans for position in range(start, end)},
        names,
    ) == find_benchmark_matches(words, items)
    assert all(span[1] < next_span[0] for span, next_span in zip(spans, spans[1:]))


@pytest.mark.parametrize("bytes_per_pass", [1_000_000, 40])
def test_find_handles_edge_cases(spark, items, bytes_per_pass):
    expected = {
        None: (0, 0, []),
        "": (0, 0, []),
        "which RIVER runs-past the old mill at the": (9, 0, []),
        "so, which RIVER runs-past the old\nmill at the foot say seven": (
            13,
            12,
            ["10", "9"],
        ),
        "past the old mill at the foot of mount ämber": (10, 0, []),
        "it has no name": (4, 2, []),
        f"{random_text(random.Random(0), 300_000)} {QUESTION}": (300_013, 13, ["10"]),
    }
    rows = [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    actual = collect_rows(
        Decontaminator(items, bytes_per_pass=bytes_per_pass).find(table(spark, rows))
    )
    assert len(actual) == len(rows)
    assert all(
        (row["n_words"], row["n_hit"], row["item_ids"]) == expected[row["text"]]
        for row in actual
    )


def test_remove_strips_matches_and_drops_heavily_contaminated_documents(spark, items):
    docs = table(
        spark,
        enumerate(
            [f"{FILLER}. {QUESTION} Né, {FILLER}", f"Q: {QUESTION}", FILLER, None]
        ),
    )
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_rows(Decontaminator(items).remove(docs))
    }
    assert actual == {0: f"{FILLER}. ? Né, {FILLER}", 2: FILLER, 3: None}


def test_multi_pass_removal_matches_single_pass(spark):
    rng = random.Random(0)
    words = random_text(rng, 60).split()
    overlapping_items = [
        " ".join(words[start : start + 12]) for start in range(0, 50, 4)
    ]
    benchmark = table(spark, enumerate(overlapping_items), "item_id long, text string")
    texts = [
        f"{random_text(rng, 30)} {' '.join(words[start : 3 * start])} {random_text(rng, 30)}"
        for start in range(20)
    ]
    docs = table(spark, enumerate([*texts, *texts, None]))

    def decontaminate(bytes_per_pass: int) -> dict[int, str | None]:
        cleaned_docs = Decontaminator(benchmark, bytes_per_pass=bytes_per_pass).remove(
            docs
        )
        return {row["doc_id"]: row["text"] for row in collect_rows(cleaned_docs)}

    single_pass_result = decontaminate(1_000_000)
    assert (
        single_pass_result[0] == texts[0] and len(single_pass_result[19].split()) == 62
    )
    assert decontaminate(300) == single_pass_result


def test_min_coverage_detects_shorter_matches(spark, items):
    docs = table(
        spark,
        enumerate(["river runs past the old mill at", "river runs past the old mill"]),
    )
    assert [
        row["n_hit"]
        for row in collect_rows(Decontaminator(items, min_coverage=0.5).find(docs))
    ] == [7, 0]


def test_empty_benchmark_leaves_documents_unchanged(spark, items):
    cleaned_docs = Decontaminator(items.limit(0)).remove(table(spark, [(1, QUESTION)]))
    assert collect_rows(cleaned_docs) == [{"doc_id": 1, "text": QUESTION}]


def test_query_matches_reference_sql(spark, dataset):
    assert_tables_equal(
        queries.benchmark_overlap(spark, dataset),
        run_reference_sql("benchmark_overlap", dataset),
    )
