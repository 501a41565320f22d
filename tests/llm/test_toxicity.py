from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from routelens.llm import queries
from routelens.llm.label_model import LabelModel
from routelens.llm.lexicon_mining import mine_lexicons
from routelens.llm.toxicity import fit_toxicity
from routelens.plans.parameters import create_parameter_df
from tests.llm.samples import (
    collect_rows,
    random_text,
    apply_word_edits,
    read_parquet_rows,
    table,
)

# The toxic text in these tests is synthetic.
TOXIC_TEXT = "Shut up, you are a stupid, worthless “IDIOT”."


@pytest.fixture(scope="module")
def scores(spark, dataset) -> list[dict]:
    return queries.toxicity_scores(spark, dataset).toArrow().to_pylist()


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    accuracies = [0.95, 0.9, 0.85, 0.9, 0.7]
    votes = np.array(
        [
            true_labels ^ (rng.random(len(true_labels)) > accuracy)
            for accuracy in accuracies
        ]
    )
    votes = np.vstack(
        [votes, *(votes[-1] ^ (rng.random(len(true_labels)) < 0.02) for _ in range(2))]
    ).T.astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.02)
    assert {(4, 5), (4, 6)} <= {
        tuple(sorted(edge)) for edge in enumerate(model.parents.tolist())
    }
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert (
        np.mean((model.posterior(votes) >= 0.5) == true_labels)
        > np.mean((votes.mean(axis=1) > 0.5) == true_labels) + 0.05
    )


def test_lexicon_mining_finds_stem_and_ignores_words_from_near_duplicates(spark):
    rng = random.Random(0)
    duplicated_text = (
        " ".join(f"{letter}plain" for letter in "abcdefghijklmnopqrstuv")
        + f" {random_text(rng, 200, 300)}"
    )
    rows = [(random_text(rng, 50, 300), False) for _ in range(200)] + [
        (apply_word_edits(rng, duplicated_text, 1), True) for _ in range(50)
    ]
    rows += [(f"{random_text(rng, 50, 300)} Zorg{i}", True) for i in range(20)]
    lexicons = mine_lexicons(
        create_parameter_df(spark, rows, "text string, toxic boolean"), max_entries=100
    )
    assert "zorg" in lexicons["sure_stems"].stems
    assert all(
        entry.startswith("zorg")
        for words, stems in lexicons.values()
        for entry in (*words, *stems)
    )


def test_trains_on_seed_labeling_functions_alone_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{random_text(rng, 80)} {TOXIC_TEXT * (doc_id % 8 == 0)}")
        for doc_id in range(400)
    ]
    rows += [(None, None), (1, ""), (1, "")]
    model = fit_toxicity(
        table(spark, rows),
        table(spark, [(None, 1), (2, None), (-1, 1)], "doc_id long, toxic int"),
    )
    benign_text = f"Take out the trash. {random_text(rng, 300)}"
    long_toxic_text = random_text(rng, 200_000) + TOXIC_TEXT * 2_000
    expected = {None: 0, "": 0, benign_text: 0, TOXIC_TEXT: 1, long_toxic_text: 1}
    docs_df = table(
        spark, [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    )
    docs_df = docs_df.withColumn("score", lit("stale"))
    scored_rows = collect_rows(model.score(docs_df))
    assert [row["predicted"] for row in scored_rows] == [
        label for label in expected.values() for _ in range(3)
    ]
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert [row["text"] for row in collect_rows(model.reject(docs_df))] == [
        row["text"] for row in scored_rows if not row["predicted"]
    ]


def test_held_out_predictions_meet_f1_threshold(scores, dataset):
    labels = dict(read_parquet_rows(dataset, "labels", "doc_id", "toxic"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scores)
    held_out_rows = [
        row for row in scores if row["held_out"] and row["doc_id"] in labels
    ]
    prediction_label_pairs = [
        (row["predicted"], labels[row["doc_id"]]) for row in held_out_rows
    ]
    assert (
        2 * prediction_label_pairs.count((1, 1)) / sum(map(sum, prediction_label_pairs))
        >= 0.85
    )


def test_held_out_labels_do_not_affect_scores(spark, scores, dataset):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, dataset, name)
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    rescored_df = queries.fit_production_toxicity_model(
        docs_df, flipped_labels_df
    ).score(docs_df.select("doc_id", "text"))
    assert dict(rescored_df.select("doc_id", "score").collect()) == pytest.approx(
        {row["doc_id"]: row["score"] for row in scores}, abs=1e-4
    )
