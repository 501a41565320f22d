"""Exact Jaccard self-join on word shingles, with PartEnum candidate generation and verification on the full sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from routelens.llm.components import connected_components
from routelens.llm.partenum import PartEnum, ShingleSets
from routelens.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    join_results,
    document_key,
    select_keyed_texts,
    filter_by_ids,
    written_steps,
)
from routelens.llm.signature_index import (
    IndexConfig,
    find_candidate_clusters,
    compute_set_metadata,
    count_shared_signatures,
)
from routelens.llm.tiles import assign_tiles, map_tiles
from routelens.llm.words import to_list_array, chunk_batches
from routelens.plans.groups import skew_join_aggregate, most_common
from routelens.plans.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Fixed overhead added to each set's shingle count when sizing blocks. Limits the number of tiny sets per block.
_SET_WEIGHT = 200


class SimilarPairs(NamedTuple):
    """Result of a similarity join, with exact duplicates collapsed to one representative.

    `membership` maps each document id to the `representative_id` of all documents with the same non-empty shingle set.
    `links` has every similar pair of representatives (`left_id` < `right_id`) with `n_shared` shingles and `similarity`.
    """

    membership: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms a single
    shingle. A text that is null or has no words has no shingles and never matches. Texts are never truncated.
    Rows that share an id are treated as one document with the matches of all its texts. Null ids are ignored.
    Shingles are compared by 64-bit hashes and full sets by 127-bit hashes; barring collisions, no match is missed.

    A task compares at most two blocks of about `shingles_per_block` shingles at a time.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"
    shingles_per_block: int = 500_000
    index_sizes: IndexConfig = IndexConfig()

    def __post_init__(self):
        if not 0.01 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.01 to 1, and a shingle needs at least one word"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles` and `component_id` (the connected component's smallest id). Both are null for null ids."""
        with written_steps(docs.sparkSession) as persist:
            sets, membership, candidates = self._search(docs)
            roots = self._roots(membership, candidates).withColumnRenamed("node", "doc")
            results = persist(
                sets.select(*DOCUMENT_KEY_COLUMNS, "n_shingles")
                .distinct()
                .join(roots, "doc", "left")
            )

        def build_columns(result: Column) -> dict[str, Column]:
            return {
                "n_shingles": result["n_shingles"],
                "component_id": coalesce(result["root"], self.id_column),
            }

        return join_results(
            docs, document_key(self.id_column, self.text_column), results, build_columns
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the document with the smallest id in each component. Rows with a null id are always kept."""
        with written_steps(docs.sparkSession) as persist:
            _, membership, candidates = self._search(docs)
            duplicate_ids = persist(self._roots(membership, candidates).select("node"))
        return filter_by_ids(
            docs, self.id_column, duplicate_ids, duplicate_ids.count(), "anti"
        )

    def pairs(self, docs: DataFrame) -> SimilarPairs:
        """Return all similar pairs. Unlike `components`, this is quadratic in the size of a near-duplicate group."""
        with written_steps(docs.sparkSession) as persist:
            _, membership, candidates = self._search(docs)
            members = candidates.withColumns(
                {"probing": lit(True), "probed": lit(True)}
            )
            edges = map_tiles(
                assign_tiles(members, "cluster", "doc", self._load),
                "cluster",
                partial(_find_all_edges, threshold=self._exact_threshold),
                "left_id long, right_id long, n_shared long, similarity double",
            )
            output_membership = membership.toDF(self.id_column, "representative_id")
            return SimilarPairs(
                persist(output_membership.distinct()), persist(edges.distinct())
            )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _load(self) -> Column:
        return (col("n_shingles") + _SET_WEIGHT) / self.shingles_per_block

    def _search(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return set metadata, each document's representative, and candidate cluster members with their shingles."""
        texts = select_keyed_texts(
            docs.filter(col(self.id_column).isNotNull()),
            self.id_column,
            self.text_column,
        )
        index_args = (
            PartEnum(self._exact_threshold),
            self.shingle_words,
            self.index_sizes,
        )
        sets, metrics = materialize_with_metrics(
            compute_set_metadata(texts, *index_args), shingles=F.sum("n_shingles")
        )

        set_key = ["handle", "checksum"]
        first_docs = sets.filter("n_shingles > 0").groupBy(
            *set_key, "spare_0", "spare_1"
        )
        first_docs = first_docs.agg(F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("first"))
        distinct_sets = materialize(first_docs.select("*", "first.*").drop("first"))
        representatives = distinct_sets.select(
            *set_key, col("doc").alias("representative")
        )
        membership = sets.join(representatives, set_key).select("doc", "representative")

        clusters = find_candidate_clusters(
            count_shared_signatures(texts, sets, metrics["shingles"] or 0, *index_args),
            distinct_sets,
        )
        clusters, count = materialize_and_count(clusters)
        candidate_texts = filter_by_ids(
            texts, "doc", clusters.select("doc"), count
        ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
        shingled = candidate_texts.join(clusters, DOCUMENT_KEY_COLUMNS).mapInArrow(
            partial(_add_shingles, shingle_words=self.shingle_words),
            "doc long, variant long, clusters array<long>, n_shingles long, shingles array<long>",
        )
        members = shingled.withColumn("cluster", explode("clusters"))
        return (
            sets,
            membership,
            materialize(members.select("cluster", "doc", "n_shingles", "shingles")),
        )

    def _roots(self, membership: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compute connected components from spanning edges rather than from all similar pairs.

        If a cluster is too large for one block, each member is first hashed into two blocks, which connects near
        duplicates at linear cost. Only members outside the largest component are then compared with all the others.
        """
        sizes = candidates.groupBy("cluster").agg(
            ceil(F.sum(self._load)).alias("blocks")
        )
        sizes, metrics = materialize_with_metrics(
            sizes, split=count_if(col("blocks") > 1)
        )
        tile_ids = [
            pmod(xxhash64("doc", lit(salt)), col("blocks")) for salt in range(2)
        ]
        tiles = candidates.join(sizes, "cluster").withColumn(
            "tile", explode(array_distinct(array(*tile_ids)))
        )
        block_edges = self._span(tiles.withColumn("root", col("doc")))
        roots = connected_components(
            block_edges.union(membership.filter("doc != representative"))
        )
        if not metrics["split"]:
            return roots

        members = candidates.join(sizes.filter("blocks > 1"), "cluster", "semi")
        members = members.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
        members = materialize(members.withColumn("root", coalesce("root", "doc")))
        component_sizes = members.groupBy("cluster", "root").count()
        largest_components = component_sizes.groupBy("cluster").agg(
            most_common("root", "count").alias("largest")
        )
        probe_flags = {"probing": col("root") != col("largest"), "probed": lit(True)}
        members = skew_join_aggregate(
            members, largest_components, ["cluster"]
        ).withColumns(probe_flags)
        return connected_components(
            self._span(assign_tiles(members, "cluster", "doc", self._load)).union(roots)
        )

    def _span(self, tiles: DataFrame) -> DataFrame:
        find_edges = partial(_find_spanning_edges, threshold=self._exact_threshold)
        members = tiles.select("cluster", "tile", "root", "shingles")
        return map_tiles(members, "cluster", find_edges, "node long, root long")


class _TileBitMatrix:
    """Bit matrix for a tile, with one row per set and one column per shingle that occurs in at least two sets."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        shingle_lists = rows["shingles"].combine_chunks()
        self.threshold = threshold
        self.sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        _, shingle_ids, doc_freq = np.unique(
            shingle_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        row_indices = np.repeat(np.arange(len(rows)), self.sizes)[is_shared]
        bit_indices = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]].astype(
            np.uint64
        )
        self.bits = np.zeros(
            (len(rows), np.count_nonzero(doc_freq > 1) // 64 + 1), np.uint64
        )
        np.add.at(
            self.bits,
            (row_indices, bit_indices // 64),
            np.uint64(1) << bit_indices % 64,
        )
        self.viable = np.flatnonzero(
            self._reaches(np.bincount(row_indices, minlength=len(rows)), self.sizes)
        )

    def similar(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the candidates similar to the `query` set, and their intersection sizes with it."""
        cols = np.flatnonzero(self.bits[query])
        overlap = np.bitwise_count(
            self.bits[candidates[:, None], cols] & self.bits[query, cols]
        ).sum(axis=1, dtype=np.int64)
        is_similar = self._reaches(
            overlap, self.sizes[query] + self.sizes[candidates] - overlap
        )
        return candidates[is_similar], overlap[is_similar]

    def _reaches(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= total * self.threshold.numerator


def _find_spanning_edges(
    rows: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges between existing `root`s that connect all similar sets. Already connected sets are not compared."""
    matrix = _TileBitMatrix(rows, threshold)
    roots = rows["root"].to_numpy()
    unvisited, frontier = matrix.viable, []
    while len(unvisited):
        if frontier:
            current = frontier.pop()
            reached_roots = np.unique(roots[matrix.similar(current, unvisited)[0]])
            yield from ((root, int(roots[current])) for root in reached_roots.tolist())
        else:
            reached_roots = roots[unvisited[:1]]
        if len(reached_roots):
            is_reached = np.isin(roots[unvisited], reached_roots, kind="sort")
            frontier += unvisited[is_reached].tolist()
            unvisited = unvisited[~is_reached]


def _find_all_edges(
    rows: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, int, int, float]]:
    matrix = _TileBitMatrix(rows, threshold)
    ids = rows["doc"].to_numpy()
    probing, probed = (
        matrix.viable[rows[side].to_numpy()[matrix.viable]]
        for side in ("probing", "probed")
    )
    for left in probing:
        for right, n_shared in zip(
            *matrix.similar(left, probed[ids[probed] > ids[left]]), strict=True
        ):
            yield ids[left], ids[right], n_shared, n_shared / (
                matrix.sizes[left] + matrix.sizes[right] - n_shared
            )


def _add_shingles(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        shingles, sizes = ShingleSets.of(chunk["text"], shingle_words)
        with_sizes = chunk.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes)
        )
        yield with_sizes.append_column(
            "shingles", to_list_array(shingles.view(np.int64), sizes)
        )
