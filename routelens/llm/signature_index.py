"""Candidate generation that clusters shingle sets sharing a PartEnum signature.

A corpus has about as many signatures as words, and nearly all are unique. They are therefore packed into per-bucket
arrays for the shuffle, and only shared signatures are expanded into rows. Each set is identified by its `handle`, a
fingerprint that is the same for identical sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)

from routelens.llm.partenum import PartEnum, ShingleSets
from routelens.llm.rows import DOCUMENT_KEY_COLUMNS
from routelens.llm.words import to_list_array, combine, chunk_batches, run_start_mask
from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import materialize

_SET_SCHEMA = """doc long, variant long, n_shingles long, handle long, checksum long,
    spare_0 long, spare_1 long, scouted_0 array<long>, scouted_1 array<long>"""
_BLOCK_SCHEMA = "bucket long, keys array<int>, handles array<long>"
_SHARED_SCHEMA = "handle long, frequency long, cluster long, signatures long"
_HOT_FREQUENCY = 2**62


@dataclass(frozen=True)
class IndexConfig:
    """Partitioning and skew settings. These do not affect which sets are found to be similar.

    Signatures are first sampled from one in `scout_every` documents. Of those seen at least `hot_count` times, the
    `max_hot` most frequent are treated as hot keys: their postings are salted across all buckets to avoid skew.
    """

    signatures_per_bucket: int = 1_000_000
    scout_every: int = 256
    hot_count: int = 8
    max_hot: int = 500_000


def compute_set_metadata(
    texts: DataFrame, scheme: PartEnum, shingle_words: int, config: IndexConfig
) -> DataFrame:
    """Return each document's set size, fingerprints (`handle` and `checksum`) and spare signature count per parity."""

    def compute_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = ShingleSets.of(chunk["text"], shingle_words)
            is_sampled = chunk["scout"].to_numpy(zero_copy_only=False)
            spare, sampled = {}, {}
            for parity in (0, 1):
                signatures, set_indices, spare[f"spare_{parity}"] = scheme.sign(
                    sets, parity
                )
                sample_indices = np.flatnonzero(is_sampled[set_indices])
                sample_indices = sample_indices[
                    np.argsort(set_indices[sample_indices], kind="stable")
                ]
                counts = np.bincount(set_indices[sample_indices], minlength=len(chunk))
                sampled[f"scouted_{parity}"] = to_list_array(
                    signatures[sample_indices].view(np.int64), counts
                )
            metadata = {
                "n_shingles": sets.sizes,
                "handle": sets.fingerprints(1),
                "checksum": sets.fingerprints(2),
            }
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOCUMENT_KEY_COLUMNS},
                    **metadata,
                    **spare,
                    **sampled,
                }
            )

    flagged = texts.withColumn(
        "scout", pmod(xxhash64(*DOCUMENT_KEY_COLUMNS), lit(config.scout_every)) == 0
    )
    return flagged.mapInArrow(compute_metadata, _SET_SCHEMA)


def count_shared_signatures(
    texts: DataFrame,
    sets: DataFrame,
    total_shingles: int,
    scheme: PartEnum,
    shingle_words: int,
    config: IndexConfig,
) -> DataFrame:
    """Count each set's shared `signatures` by `parity`, `frequency` and `cluster` (a signature's minimum handle).

    Even and odd bands are disjoint, so they are shuffled sequentially, which halves the peak shuffle space.
    """
    hot = _collect_hot_signatures(sets, config)
    buckets = (
        texts.sparkSession.sparkContext.defaultParallelism
        + total_shingles // config.signatures_per_bucket // 2
    )
    flush = partial(_flush_to_buckets, hot=hot["signature"].to_numpy(), buckets=buckets)

    def emit_postings(
        batches: Iterable[pa.RecordBatch], parity: int
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_batches(batches):
            chunk_sets = ShingleSets.of(chunk["text"].unique(), shingle_words)
            signatures, set_indices, _ = scheme.sign(chunk_sets, parity)
            buffer.append(
                np.stack(
                    [signatures.view(np.int64), chunk_sets.fingerprints(1)[set_indices]]
                )
            )
            if (
                sum(postings.shape[1] for postings in buffer)
                >= config.signatures_per_bucket
            ):
                yield flush(buffer)
        if buffer:
            yield flush(buffer)

    def match_bucket(blocks: pa.Table) -> pa.Table:
        return _match_bucket_signatures(blocks, hot["cluster"].to_numpy())

    def count_for_parity(parity: int) -> DataFrame:
        blocks = texts.select("text").mapInArrow(
            partial(emit_postings, parity=parity), _BLOCK_SCHEMA
        )
        matched = blocks.groupBy("bucket").applyInArrow(match_bucket, _SHARED_SCHEMA)
        counts = matched.groupBy("handle", "frequency", "cluster").agg(
            F.sum("signatures").alias("signatures")
        )
        return materialize(counts.withColumn("parity", lit(parity)))

    return count_for_parity(0).union(count_for_parity(1))


def find_candidate_clusters(shared: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return the candidate `clusters` of each distinct set that has any. Two similar sets always share a cluster.

    Each set first prunes its most frequent signatures, up to its spare count, which filters out boilerplate. Each
    cluster is then merged into the minimum cluster of its representative set, so near duplicates end up in just one.
    """
    frequency_window = Window.partitionBy("handle", "checksum", "parity").orderBy(
        desc("frequency"), "cluster"
    )
    memberships = materialize(
        shared.join(distinct_sets, "handle")
        .withColumn("spent", F.sum("signatures").over(frequency_window))
        .filter("spent > if(parity = 0, spare_0, spare_1)")
        .select("handle", *DOCUMENT_KEY_COLUMNS, "cluster")
        .distinct()
    )
    min_clusters = (
        memberships.groupBy("handle").agg(F.min("cluster")).toDF("cluster", "lowest")
    )
    merged = skew_join_aggregate(memberships, min_clusters, ["cluster"], "left")
    return merged.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(coalesce("lowest", "cluster")).alias("clusters")
    )


def _collect_hot_signatures(sets: DataFrame, config: IndexConfig) -> pa.Table:
    sampled = sets.select(
        "handle", explode(concat("scouted_0", "scouted_1")).alias("signature")
    )
    signature_counts = sampled.groupBy("signature").agg(
        count("*").alias("count"),
        F.min("handle").alias("cluster"),
        F.max("handle").alias("highest"),
    )
    hot = signature_counts.filter(
        (col("count") >= config.hot_count) & (col("cluster") != col("highest"))
    )
    most_frequent = hot.orderBy(desc("count"), "signature").limit(config.max_hot)
    return most_frequent.select("signature", "cluster").toArrow().sort_by("signature")


def _flush_to_buckets(
    held: list[np.ndarray], hot: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Flush the `held` buffer into one row per bucket. Each buffered array has a row of signatures and one of handles.

    A signature's high 32 bits select the bucket, and its low 32 bits are the key within that bucket.
    Hot signatures are salted with the handle into negative buckets and keyed by their index in `hot`.
    """
    signatures, handles = np.hstack(held)
    held.clear()
    bucket = ((signatures >> 32) % buckets).astype(np.min_scalar_type(-buckets))
    keys = signatures.astype(np.int32)
    if len(hot):
        hot_indices = np.searchsorted(hot, signatures).clip(max=len(hot) - 1)
        salted = np.flatnonzero(hot[hot_indices] == signatures)
        bucket[salted] = (
            -1 - combine(signatures[salted], handles[salted]).view(np.int64) % buckets
        )
        keys[salted] = hot_indices[salted]
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket[order]))
    counts = np.diff(starts, append=len(order))
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int64),
            "keys": to_list_array(keys[order], counts),
            "handles": to_list_array(handles[order], counts),
        }
    )


def _match_bucket_signatures(blocks: pa.Table, hot_clusters: np.ndarray) -> pa.Table:
    """Count the shared signatures in one bucket by handle, frequency and cluster."""
    keys, handles = (
        blocks[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "handles")
    )
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_hot = blocks["bucket"][0].as_py() < 0
    order = order[is_hot | ~(is_run_start & np.append(is_run_start[1:], True))]
    order = order[np.lexsort([handles[order], keys[order]])]
    order = order[run_start_mask(keys[order], handles[order])]
    keys, handles = keys[order], handles[order]

    if is_hot:
        frequency = np.full(len(keys), _HOT_FREQUENCY)
        cluster = hot_clusters[keys]
    else:
        starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(starts, append=len(keys))
        frequency = np.repeat(counts, counts)
        cluster = np.repeat(handles[starts], counts)
    shared = pa.table(
        {"handle": handles, "frequency": frequency, "cluster": cluster}
    ).filter(frequency > 1)
    signature_counts = shared.group_by(
        shared.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return signature_counts.rename_columns({"count_all": "signatures"})
