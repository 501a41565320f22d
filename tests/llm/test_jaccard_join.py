from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from routelens.llm import queries
from routelens.llm.components import connected_components
from routelens.llm.jaccard_join import JaccardJoin
from routelens.llm.partenum import PartEnum, ShingleSets
from routelens.llm.signature_index import IndexConfig
from routelens.plans.parameters import create_parameter_df
from tests.comparing import assert_tables_equal
from tests.llm import brute_force
from tests.llm.samples import (
    collect_rows,
    random_text,
    apply_word_edits,
    run_reference_sql,
    table,
)

# Use blocks and buckets small enough that every group is split and common signatures are treated as hot keys.
SMALL_INDEX_OPTIONS = {
    "shingles_per_block": 2_000,
    "index_sizes": IndexConfig(5_000, scout_every=2, hot_count=3, max_hot=40),
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    base_text = random_text(rng, 80)
    boilerplate = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    texts = [apply_word_edits(rng, base_text, rng.randint(0, 4)) for _ in range(90)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    for length in (5, 7, 8, 12, 19, 20, 36, 68, 130, 260):
        texts.append(random_text(rng, length))
        texts += [
            f"{texts[-1]} {random_text(rng, (length - 4) // 3 + extra)}"
            for extra in (0, 1)
        ]
    texts.append(random_text(rng, 60))
    for _ in range(25):
        texts.append(apply_word_edits(rng, texts[-1], 1))
    texts += [
        long_text,
        apply_word_edits(rng, long_text, 300),
        None,
        None,
        "",
        " \n",
        "Hi  there",
        "hi THERE",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [(index - 20, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(9, 10), Fraction(2, 5), Fraction(1)]
)
def test_shared_signatures_exceed_pruning_budget_at_threshold(threshold):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 150), *rng.integers(150, 3000, 60)]:
        shingles = rng.integers(1, 2**64, union_size, dtype=np.uint64) >> np.uint64(
            rng.choice([0, 0, 20])
        )
        diff_size = union_size - -(
            -union_size * threshold.numerator // threshold.denominator
        )
        for offset in {0, diff_size // 2}:
            subsets = [shingles[offset:], shingles[: union_size - diff_size + offset]]
            sets = ShingleSets(
                np.concatenate(subsets), np.array(list(map(len, subsets)))
            )
            margins = []
            for signatures, set_ids, pruning_budgets in (
                PartEnum(threshold).sign(sets, parity) for parity in (0, 1)
            ):
                margins.append(
                    len(set(signatures[set_ids == 0]) & set(signatures[set_ids == 1]))
                    - pruning_budgets.max()
                )
            assert max(margins) > 0


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(**SMALL_INDEX_OPTIONS), JaccardJoin(threshold=0.4, shingle_words=3)],
)
def test_components_match_brute_force(spark, rows, join):
    sets = {
        doc_id: brute_force.shingles(text, join.shingle_words) for doc_id, text in rows
    }
    roots = brute_force.components(
        sets,
        brute_force.find_similar_pairs(
            list(sets.items()), Fraction(str(join.threshold))
        ),
    )
    component_rows = collect_rows(join.components(table(spark, rows)))
    actual = {
        row["doc_id"]: (row["n_shingles"], row["component_id"])
        for row in component_rows
    }
    assert actual == {
        doc_id: (len(shingles), roots[doc_id]) for doc_id, shingles in sets.items()
    }


def test_pairs_returns_all_edges_between_distinct_sets(spark, rows):
    sets = [
        (doc_id, shingles)
        for doc_id, text in rows
        if (shingles := brute_force.shingles(text))
    ]
    representative_ids = {shingles: doc_id for doc_id, shingles in reversed(sets)}
    membership, edges = JaccardJoin(**SMALL_INDEX_OPTIONS).pairs(table(spark, rows))
    assert dict(membership.collect()) == {
        doc_id: representative_ids[shingles] for doc_id, shingles in sets
    }
    expected = brute_force.find_similar_pairs(
        [pair[::-1] for pair in representative_ids.items()], Fraction(3, 4)
    )
    assert sorted(edge[:2] for edge in edges.collect()) == sorted(expected)


def test_components_handle_null_and_duplicate_ids(spark):
    docs = table(
        spark,
        [
            (None, "a b"),
            (1, "a b"),
            (1, "a b"),
            (2, "a b"),
            (2, "c d"),
            (3, "C D"),
            (4, "e"),
        ],
    )
    actual = Counter(
        (row["doc_id"], row["component_id"])
        for row in collect_rows(JaccardJoin().components(docs))
    )
    assert actual == {(None, None): 1, (1, 1): 2, (2, 1): 2, (3, 1): 1, (4, 4): 1}


def test_components_handle_paths_spanning_multiple_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 150)
    edges = [pair for index, pair in enumerate(zip(nodes, nodes[1:])) if index % 40] + [
        (5, 5)
    ]
    rng.shuffle(edges)
    actual = connected_components(
        create_parameter_df(spark, edges, "a long, b long"), links_per_task=40
    )
    expected = brute_force.components({*nodes, 5}, edges)
    assert sorted(map(tuple, actual.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_query_matches_reference_sql(spark, dataset):
    expected = run_reference_sql("near_duplicate_components", dataset)
    assert_tables_equal(queries.near_duplicate_components(spark, dataset), expected)
