from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from routelens.llm import queries
from routelens.llm.mixing import SourceMixer, compute_source_targets
from tests.llm.brute_force import split_words
from tests.llm.samples import collect_rows, random_text, read_parquet_rows, table

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Compute source targets by iteratively capping them at two epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = total - sum(capped.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_match_hand_computed_values():
    sizes = {"a": 10, "b": 30, None: 160, "empty": 0, "unwanted": 100}
    targets = compute_source_targets(
        sizes, {"a": 5, "b": 2, None: 1, "empty": 9}, volume=1, max_epochs=2
    )
    assert targets == {"a": 20, "b": 60, None: 220, "empty": 0, "unwanted": 0}
    assert compute_source_targets({"a": 10}, {"a": 1}, volume=5, max_epochs=2) == {
        "a": 20
    }
    with pytest.raises(ValueError):
        SourceMixer({"a": -1})


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, 10), "thinned" if doc_id % 3 else "doubled")
        for doc_id in range(300)
    ]
    docs_df = table(spark, rows, SCHEMA)
    weights = {"thinned": 1, "doubled": 2}
    plan = {
        row["doc_id"]: row["copies"]
        for row in collect_rows(SourceMixer(weights, volume=0.75).plan(docs_df))
    }
    mixed_rows = collect_rows(
        SourceMixer(weights, volume=0.75).mix(
            table(spark, rows[::-1], SCHEMA).repartition(5)
        )
    )
    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(plan)
    assert Counter(row["source"] for row in mixed_rows) == {
        "thinned": 75,
        "doubled": 150,
    }
    assert list(mixed_rows[0]) == ["doc_id", "text", "source"]
    assert plan != {
        row["doc_id"]: row["copies"]
        for row in collect_rows(SourceMixer(weights, 0.75, seed=1).plan(docs_df))
    }


def test_plan_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        (2, "", "hollow"),
        (3, "x " * 100_000, "a"),
    ]
    rows += [(4, "c", "unweighted")] * 2
    plan_rows = collect_rows(
        SourceMixer({None: 1, "hollow": 1, "a": 1}, volume=9).plan(
            table(spark, rows, SCHEMA)
        )
    )
    assert Counter(
        (row["doc_id"], row["size"], row["source_size"], row["target"], row["copies"])
        for row in plan_rows
    ) == {
        (None, 2, 2, 4, 2): 1,
        (1, 0, 2, 4, 2): 1,
        (2, 0, 0, 0, 0): 1,
        (3, 100_000, 100_000, 200_000, 2): 1,
        (4, 1, 2, 0, 0): 2,
    }


def test_query_meets_each_target_within_one_document(spark, dataset):
    doc_sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in read_parquet_rows(dataset, "documents", "doc_id", "text")
    }
    rows = queries.source_mix(spark, dataset).toArrow().to_pylist()
    rows_by_source = defaultdict(list)
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        doc_sizes.items()
    )
    for row in rows:
        rows_by_source[row["source"]].append(row)
    source_sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = compute_expected_targets(
        source_sizes, weights, 1.5 * sum(doc_sizes.values())
    )
    for source, source_rows in rows_by_source.items():
        assert all(row["source_size"] == source_sizes[source] for row in source_rows)
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        assert all(
            abs(row["copies"] - targets[source] / source_sizes[source]) < 1
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) < max(
            row["size"] for row in source_rows
        )
