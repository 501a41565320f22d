from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from routelens.llm import queries
from routelens.llm.sharding import assign_shards, shard_documents
from tests.llm.brute_force import least_capacity
from tests.llm.samples import collect_rows, read_parquet_rows, table


def shard_sizes(rows: list[dict]) -> Counter:
    """Return each shard's total size, asserting that its slots are contiguous and start at 0."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row.get("size", 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize(
    ("shards", "hot_rows", "key_range", "detail"),
    [(7, 0, 2**63, 60), (6, 150, 2**63, 16_384), (5, 40, 400, 30), (1, 0, 9, 9)],
)
def test_range_partitioning_minimizes_largest_shard(
    spark, shards, hot_rows, key_range, detail
):
    rng = random.Random(shards)
    rows = [
        (rng.randrange(-key_range, key_range), int(rng.paretovariate(2) * 10) - 10)
        for _ in range(300)
    ]
    rows += [rows[0][:1] + (10,)] * hot_rows + [(-key_range, 1), (key_range - 1, 1)]
    input_df = table(spark, rows, "lot long, size long")
    sharded_rows = collect_rows(
        assign_shards(input_df, shards, col("lot"), col("size"), detail=detail)
    )

    size_by_key = Counter()
    for key, size in sorted(rows):
        size_by_key[key] += size
    sizes = shard_sizes(sharded_rows)
    assert sorted(sizes) == list(range(shards))
    assert max(sizes.values()) == least_capacity(list(size_by_key.values()), shards)
    sorted_rows = sorted(sharded_rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["lot"] for row in sorted_rows] == sorted(key for key, _ in rows)
    assert len({(row["lot"], row["shard"]) for row in sharded_rows}) == len(size_by_key)


def test_handles_edge_case_rows_and_more_shards_than_groups(spark):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, "é" * 500_000),
        (4, "same"),
        (4, "same"),
        (5, "same"),
    ]
    sharded_rows = collect_rows(
        shard_documents(table(spark, rows).withColumn("slot", lit("stale")), 24)
    )
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    assert len({(row["text"], row["shard"]) for row in sharded_rows}) == 4
    assert set(shard_sizes(sharded_rows)) <= set(range(24))


def test_query_fills_all_shards_evenly(spark, dataset):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_parquet_rows(dataset, "documents", "doc_id", "text")
    }
    rows = queries.balanced_shards(spark, dataset).toArrow().to_pylist()
    doc_metadata = sorted(
        (row["doc_id"], row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in rows
    )
    assert doc_metadata == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    text_counts = Counter(texts.values())
    sizes = shard_sizes(rows)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        text_counts
    )
    assert sorted(sizes) == list(range(24))
    assert max(sizes.values()) - min(sizes.values()) <= max(
        (len(text) + 8) * count for text, count in text_counts.items()
    )
