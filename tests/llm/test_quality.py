from __future__ import annotations

import random

import pytest

from routelens.llm import queries
from routelens.llm.quality import COUNTS, QualityRule, apply_quality_rules
from tests.comparing import assert_tables_equal
from tests.llm.samples import collect_rows, run_reference_sql, read_parquet_rows, table


def generate_sentences(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "The " + " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(9))
        for _ in range(count)
    ]


def test_counts_match_hand_computed_values(spark):
    text = "a b c a b c\n\n \n#x |É😀\na b c a b c\n- wait…\r"
    (row,) = collect_rows(apply_quality_rules(table(spark, [(1, text)])))
    assert {name: row[name] for name in COUNTS} == {
        "n_words": 16,
        "word_chars": 23,
        "n_symbols": 2,
        "n_letters": 18,
        "n_capitals": 1,
        "n_stop_words": 4,
        "n_repeat_words": 12,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
    }


def test_each_rule_rejects_text_that_violates_it(spark):
    # The low-quality samples are synthetic.
    lines = generate_sentences(10)
    valid_text = "\n".join(lines)
    expected = {
        valid_text: [],
        "\n".join(generate_sentences(5)): [],
        "\n".join(generate_sentences(20_000)): [],
        "\n".join(generate_sentences(5))[4:]: ["too_short"],
        None: ["too_short"],
        "": ["too_short"],
        " ".join(lines * 2): ["repetitive"],
        "\n".join(lines * 3): ["repetitive", "repeated_lines"],
        valid_text.replace("a", "a" * 20): ["odd_word_length"],
        valid_text.replace("a", "a#"): ["many_symbols"],
        valid_text.replace("The", "Thy"): ["few_stop_words"],
        valid_text.replace("a", "1234567"): ["few_letters"],
        valid_text.upper(): ["shouting"],
        valid_text.replace(" ", "\n"): ["short_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_list"],
        valid_text.replace("\n", "...\n"): ["teasers"],
    }
    actual_rows = collect_rows(
        apply_quality_rules(
            table(
                spark, [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
            )
        )
    )
    assert [row["failed_rules"] for row in actual_rows] == [
        failed_rules for failed_rules in expected.values() for _ in range(3)
    ]
    assert all(row["kept"] == (not row["failed_rules"]) for row in actual_rows)


def test_supports_custom_rules(spark):
    docs_df = table(spark, [(1, "a b"), (2, "a b c")])
    actual_rows = collect_rows(
        apply_quality_rules(docs_df, [QualityRule("long", "n_words", at_most=2)])
    )
    assert [row["kept"] for row in actual_rows] == [True, False]
    assert all(row["kept"] for row in collect_rows(apply_quality_rules(docs_df, [])))
    with pytest.raises(ValueError, match="beauty"):
        apply_quality_rules(docs_df, [QualityRule("ugly", "beauty", at_least=1)])


def test_filtering_splits_each_text_once_without_python_udfs_or_shuffle(
    spark, small_dataset
):
    filtered_df = apply_quality_rules(
        queries.read_corpus_table(spark, small_dataset, "documents")
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("split("), plan.count("Exchange"), plan.count("Python")) == (
        2,
        0,
        0,
    )


def test_query_matches_reference_sql_and_labels(spark, dataset):
    actual = queries.quality_verdicts(spark, dataset).toArrow()
    expected = run_reference_sql("text_statistics", dataset)
    assert_tables_equal(actual.select(expected.column_names), expected)
    labels = dict(read_parquet_rows(dataset, "labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in actual.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labeled_rows
    ) >= 0.97 * len(labeled_rows)
