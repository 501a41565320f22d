"""Text quality rules: a table of thresholds compiled into a single projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from routelens.llm.rows import bind_once, extend
from routelens.llm.words import NON_WHITESPACE_PATTERN, WHITESPACE_PATTERN

# The most frequent function words in English, German, French and Spanish, one line per language.
STOP_WORDS = """
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans de du en est et il la le les pas pour que qui un une
    con del el es las lo los no para por se una y
""".split()

# A rule's measure is either a count from `compute_text_counts` or one of these (numerator, denominator) ratios.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = tuple(dict.fromkeys(count for ratio in RATIOS.values() for count in ratio))


class QualityRule(NamedTuple):
    """A threshold rule that a text fails if its measure is below `at_least` or above `at_most`."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "repeat_word_share", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", at_least=3, at_most=12),
    QualityRule("many_symbols", "symbols_per_word", at_most=0.1),
    QualityRule("few_stop_words", "stop_word_share", at_least=0.03),
    QualityRule("few_letters", "letter_share", at_least=0.6),
    QualityRule("shouting", "capital_share", at_most=0.5),
    QualityRule("short_lines", "words_per_line", at_least=3),
    QualityRule("repeated_lines", "dup_line_share", at_most=0.5),
    QualityRule("bullet_list", "bullet_line_share", at_most=0.9),
    QualityRule("teasers", "ellipsis_line_share", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the `COUNTS` columns, `failed_rules` (names, in rule order) and `kept` (true if no rule fails).

    Each row is evaluated independently on its full text, with no shuffle or Python UDF, so null ids and duplicate rows
    are allowed. Null text is treated as empty, so all its counts are 0. Thresholds are inclusive, and a ratio with a
    zero denominator never fails a rule.
    """
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *RATIOS}:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")

    def build_columns(counts: Column) -> dict[str, Column]:
        rule_results = [
            when(_fails_rule(rule, counts), lit(rule.name)) for rule in rules
        ]
        failed = array_compact(array(*rule_results).cast("array<string>"))
        return {
            **{name: counts[name] for name in COUNTS},
            "failed_rules": failed,
            "kept": size(failed) == 0,
        }

    return extend(
        docs,
        compute_text_counts(coalesce(text_column, lit("")), stop_words),
        build_columns,
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the `COUNTS`. Words are split on ASCII whitespace, and blank lines are ignored.

    `word_chars` counts code points in words, `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by any trigram that occurs more than once.
    """

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_chars(text, "#*$%&|<>"),
            "n_letters": _count_chars(text, r"\p{L}\p{M}"),
            "n_capitals": _count_chars(text, r"\p{Lu}"),
            "n_stop_words": _count_matching(
                words, lambda word: lower(word).isin(*stop_words)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: right(line, lit(8)).rlike(r"(\.\.\.|…)\s*$")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = array_remove(split(text, f"{WHITESPACE_PATTERN}+"), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return bind_once(
        struct(all_words.alias("words"), non_blank_lines.alias("lines")), build_counts
    )


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    ratio = RATIOS.get(rule.measure)
    value = (
        try_divide(*(counts[name] for name in ratio)) if ratio else counts[rule.measure]
    )
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _count_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_trigram(word: Column, pos: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("words"),
            pos.alias("at"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == get(ngrams, i - 1)["words"]) | (
                ngram["words"] == get(ngrams, i + 1)["words"]
            )

        positions = transform(
            F.filter(ngrams, is_repeated),
            lambda ngram: sequence(ngram["at"], ngram["at"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return bind_once(
        sort_array(transform(first_words, build_trigram)), count_covered_words
    )
