"""Predefined corpus queries, each applying one operator to a full table with production settings.

A corpus folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as NAME.parquet.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    xxhash64,
)

from routelens.llm import quality, warc
from routelens.llm.decontamination import Decontaminator
from routelens.llm.html_text import extract_main_text
from routelens.llm.jaccard_join import JaccardJoin
from routelens.llm.line_dedup import remove_repeated_lines
from routelens.llm.mixing import SourceMixer
from routelens.llm.rows import select_named, written_steps
from routelens.llm.sharding import assign_shards, stored_bytes
from routelens.llm.suffix_dedup import remove_repeated_passages
from routelens.llm.toxicity import ToxicityModel, fit_toxicity
from routelens.plans.parameters import collect_parameters
from routelens.plans.scratch import materialize, create_scratch_folder

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the named DuckDB reference query over the corpus tables, written for clarity rather than speed."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def build_production_mixer(docs: DataFrame) -> SourceMixer:
    """Build a mixer that targets 150% of the corpus word count.

    `SOURCE_WEIGHTS` are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = collect_parameters(docs.select("source").distinct(), "sources")
    sorted_sources = sorted(
        (source for (source,) in sources), key=lambda source: (source is None, source)
    )
    return SourceMixer(
        dict(zip(sorted_sources, cycle(SOURCE_WEIGHTS))), volume=1.5, max_epochs=2
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_production_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, excluding both the texts and the labels of the holdout set."""
    return fit_toxicity(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_corpus_table(spark, folder, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = build_production_mixer(docs).plan(docs)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate passages of 50 or more words, and its text with only first occurrences kept."""
    return remove_repeated_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read the records back and resolve revisits."""
    with written_steps(spark) as persist_result, create_scratch_folder(
        spark, "archives"
    ) as scratch:
        archive_path = scratch.join("pages")
        warc.write_archives(
            warc.pages_to_captures(read_corpus_table(spark, folder, "pages")),
            archive_path,
        )
        records = warc.resolve_revisits(
            materialize(warc.read_archives(spark, archive_path, with_payloads=False))
        )
        return persist_result(
            records.select(
                "page_id",
                "payload_bytes",
                "payload_digest",
                "record_type",
                "refers_to",
                "url",
            )
        )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes while keeping identical texts together."""
    docs = read_corpus_table(spark, folder, "documents")
    doc_metadata = select_named(
        docs,
        doc_id=col("doc_id"),
        size=stored_bytes("text"),
        text_crc32=crc32(coalesce("text", lit(""))),
        group=xxhash64("text"),
    )
    with written_steps(spark) as persist_result:
        sharded = assign_shards(
            materialize(doc_metadata),
            SHARDS,
            col("group"),
            col("size"),
            [col("doc_id")],
        )
        strategy = lit("bytes").alias("law")
        grown_shard = lit(None).cast("int").alias("grown_shard")
        return persist_result(
            sharded.select(
                "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
            )
        )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_production_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels")
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words, and a count and hash of the matched items."""
    overlaps = Decontaminator(read_corpus_table(spark, folder, "benchmark")).find(
        read_corpus_table(spark, folder, "documents")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality filter, and the rules it fails."""
    evaluated = quality.apply_quality_rules(
        read_corpus_table(spark, folder, "documents")
    )
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.75."""
    components = JaccardJoin().components(read_corpus_table(spark, folder, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and count the removed lines per document."""
    return remove_repeated_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
