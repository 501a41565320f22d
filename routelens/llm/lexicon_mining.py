"""Language-agnostic mining of toxic words and stems from a labelled sample of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    get,
    inline,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from routelens.llm.rows import bind_once
from routelens.llm.toxic_cues import WORD_PATTERN, Lexicon
from routelens.plans.scratch import materialize, materialize_with_metrics

MINED_LEXICONS = ("sure_words", "likely_words", "sure_stems", "likely_stems")

_STEM_LENGTHS = range(4, 8)
_SKETCH_SIZE = 4
# An entry must reach the minimum lift (toxic-to-clean frequency ratio) and one of the G statistic thresholds.
_MIN_LIFT = 20
_LIKELY, _SURE = 12, 30


def mine_lexicons(labelled: DataFrame, max_entries: int) -> dict[str, Lexicon]:
    """Build `MINED_LEXICONS` from the `max_entries` most significant entries in rows with `text` and boolean `toxic`.

    Words are counted once per document and near duplicates are dropped, so spam and heavily duplicated texts do not
    make ordinary words look toxic. The lexicons are empty unless the sample has both toxic and clean documents.
    """
    tokenized = labelled.select(
        "toxic", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    sketches = tokenized.select(
        "toxic",
        xxhash64("toxic", "words").alias("document"),
        bind_once(col("words"), _minhash_sketch).alias("sketch"),
        array_distinct("words").alias("words"),
    )
    doc_words = _drop_near_duplicates(materialize(sketches)).select(
        "toxic", "document", explode("words").alias("word")
    )
    toxic_document = when(col("toxic"), col("document"))
    vocabulary = doc_words.groupBy("word").agg(
        count_if("toxic").alias("toxic"),
        count_if(~col("toxic")).alias("clean"),
        F.min(toxic_document).alias("first"),
        F.max(toxic_document).alias("last"),
    )
    vocabulary, totals = materialize_with_metrics(
        vocabulary, toxic=F.sum("toxic"), clean=F.sum("clean")
    )
    entries = (
        _select_significant_entries(vocabulary, **totals).limit(max_entries).collect()
        if all(totals.values())
        else []
    )

    def filter_entries(is_stem: bool, high_confidence: bool) -> list[str]:
        return [
            row.entry
            for row in entries
            if (row.is_stem, row.significance >= _SURE) == (is_stem, high_confidence)
        ]

    word_lexicons = [
        Lexicon(words=filter_entries(False, high_confidence))
        for high_confidence in (True, False)
    ]
    stem_lexicons = [
        Lexicon(stems=filter_entries(True, high_confidence))
        for high_confidence in (True, False)
    ]
    return dict(zip(MINED_LEXICONS, word_lexicons + stem_lexicons, strict=True))


def _minhash_sketch(words: Column) -> Column:
    """Return a bottom-k MinHash sketch of word trigrams. Near duplicates share a hash with high probability."""
    trigram_hashes = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    return F.slice(sort_array(array_distinct(trigram_hashes)), 1, _SKETCH_SIZE)


def _drop_near_duplicates(sketches: DataFrame) -> DataFrame:
    """Keep documents that have the smallest `document` key within their label for every hash in their sketch."""
    hashes = sketches.select("toxic", "document", explode("sketch").alias("hash"))
    bucket_counts = (
        hashes.groupBy("toxic", "hash")
        .agg(F.min("document").alias("document"))
        .groupBy("document")
        .count()
    )
    return (
        sketches.join(bucket_counts, "document")
        .filter(col("count") == size("sketch"))
        .dropDuplicates(["document"])
    )


def _select_significant_entries(
    vocabulary: DataFrame, toxic: int, clean: int
) -> DataFrame:
    forms = [(col("word"), False)]
    forms += [
        (when(F.length("word") >= length, left("word", lit(length))), True)
        for length in _STEM_LENGTHS
    ]
    entries = inline(
        array(
            *(
                struct(form.alias("entry"), lit(is_stem).alias("is_stem"))
                for form, is_stem in forms
            )
        )
    )
    in_multiple_toxic_docs = F.min("first") != F.max("last")
    entry_counts = (
        vocabulary.select("*", entries)
        .dropna(subset="entry")
        .groupBy("entry", "is_stem")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            in_multiple_toxic_docs.alias("recurs"),
        )
    )

    def g_statistic_term(label: str, total: int) -> Column:
        expected = (col("toxic") + col("clean")) * (total / (toxic + clean))
        return when(
            col(label) > 0, 2 * col(label) * log(col(label) / expected)
        ).otherwise(0)

    lift = (col("toxic") / toxic) / (
        (col("clean") + 0.5 * clean / (toxic + clean)) / clean
    )
    scored = entry_counts.withColumn(
        "significance",
        g_statistic_term("toxic", toxic) + g_statistic_term("clean", clean),
    )
    significant = scored.filter(
        col("recurs") & (lift >= _MIN_LIFT) & (col("significance") >= _LIKELY)
    )
    return significant.orderBy(desc("significance"), "entry", "is_stem")
