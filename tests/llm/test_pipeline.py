from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from routelens.llm import queries
from routelens.plans.concurrency import run_concurrently
from tests.llm.samples import random_text, apply_word_edits

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TABLES = ("documents", "labels", "benchmark", "pages")
QUERIES = (
    corpus_pipeline.run,
    queries.source_mix,
    queries.repeated_passages,
    queries.page_texts,
    queries.archived_pages,
    queries.balanced_shards,
    queries.toxicity_scores,
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.near_duplicate_components,
    queries.deduplicated_lines,
)


@pytest.fixture
def corpus(tmp_path, small_dataset):
    """Return a function that writes the given rows to a corpus directory. Omitted tables are written empty."""

    def write_corpus(**tables: list[tuple]) -> str:
        for name in TABLES:
            schema = pq.read_schema(f"{small_dataset}/{name}.parquet")
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus


def test_sharded_output_reflects_every_pipeline_stage(spark, corpus):
    # "zorg" and its variants are synthetic toxic terms.
    rng = random.Random(0)
    benchmark_text = random_text(rng, 25)
    texts = {doc_id: random_text(rng, 100, vocabulary=500) for doc_id in range(300)}
    toxic_ids = set(range(0, 300, 10))
    texts |= {
        doc_id: f"{texts[doc_id]} zorg{doc_id} zorgs zorging" for doc_id in toxic_ids
    }
    texts |= {
        301: texts[1],
        302: apply_word_edits(rng, texts[2], 1),
        3: f"{texts[3]} {benchmark_text}",
        303: benchmark_text,
        304: None,
    }
    corpus_dir = corpus(
        documents=[
            (doc_id, text, None, ["a", "b", None][doc_id % 3], text and len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(200)],
        benchmark=[(1, benchmark_text)],
    )
    rows = corpus_pipeline.run(spark, corpus_dir).toArrow().to_pylist()

    assert list(rows[0]) == [*DOCUMENT_COLUMNS, "shard", "slot"]
    copies = Counter(row["doc_id"] for row in rows)
    assert copies.keys().isdisjoint({*toxic_ids, 301, 302, 303})
    # Three equal-sized sources share a budget of 4.5 epochs: the first is capped at 2, and the others get 5/3 and 5/6.
    assert all(
        copies[doc_id] in [{2}, {1, 2}, {0, 1}][doc_id % 3]
        for doc_id in range(300)
        if doc_id not in toxic_ids
    )
    assert Counter(row["source"] for row in rows if row["source"] != "b") == {
        "a": 180,
        None: 75,
    }
    assert all(
        benchmark_text not in row["text"] and row["n_chars"] == len(row["text"])
        for row in rows
        if row["text"]
    )
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)
    assert {row["shard"] for row in rows} == set(range(24))


def test_empty_tables_produce_empty_results(spark, corpus):
    corpus_dir = corpus()
    counts = run_concurrently(
        spark,
        [
            lambda query=query: query(spark.newSession(), corpus_dir).count()
            for query in QUERIES
        ],
    )
    assert counts == [0] * len(QUERIES)
