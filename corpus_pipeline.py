"""Build training shards from raw documents: filter toxic content, remove near duplicates and benchmark passages,
mix the sources and shard the result.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from routelens.llm.decontamination import Decontaminator
from routelens.llm.jaccard_join import JaccardJoin
from routelens.llm.queries import (
    SHARDS,
    read_corpus_table,
    build_production_mixer,
    fit_production_toxicity_model,
)
from routelens.llm.sharding import shard_documents
from routelens.plans.scratch import release, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and their labels, and drop the documents it flags."""
    return fit_production_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).reject(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that mostly consist of them."""
    decontaminated_df = Decontaminator(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).remove(docs)
    return decontaminated_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ids."""
    return build_production_mixer(docs).mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to each row."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in shared storage and releasing the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        with scratch_scope(spark) as materialize_result:
            previous_docs, docs = docs, materialize_result(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
