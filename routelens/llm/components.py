"""Distributed connected components. The graph does not have to fit in a single process's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
    release,
)


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. `edges` must have two integer columns.

    Root nodes are omitted from the result. In each iteration, tasks contract their local edges into stars, then
    stars that share a node are hooked together and paths are shortened by pointer jumping. Rows are never grouped
    by root, so a very large component does not cause data skew.
    """
    edges, edge_count = materialize_and_count(edges.toDF("node", "root"))
    while True:
        coalesced_edges = edges.select("node", "root").coalesce(
            1 + edge_count // links_per_task
        )
        stars = materialize(
            coalesced_edges.mapInArrow(
                partial(_contract_edges, limit=links_per_task), "node long, root long"
            )
        )
        release(edges)
        edges, metrics = materialize_with_metrics(
            _hook_and_shortcut(stars), count=count("*"), moved=count_if("moved")
        )
        release(stars)
        if not metrics["moved"]:
            return edges.drop("moved")
        edge_count = metrics["count"]


def _hook_and_shortcut(stars: DataFrame) -> DataFrame:
    min_roots = stars.groupBy("node").agg(F.min("root").alias("lowest"))
    with_min_root = skew_join_aggregate(stars, min_roots, ["node"])
    with_grandparent = skew_join_aggregate(
        with_min_root, min_roots.toDF("lowest", "above"), ["lowest"], "left"
    )
    needs_hook = col("root") != col("lowest")
    return with_grandparent.select(
        when(needs_hook, col("root")).otherwise(col("node")).alias("node"),
        coalesce("above", "lowest").alias("root"),
        (needs_hook | col("above").isNotNull()).alias("moved"),
    ).distinct()


def _contract_edges(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= limit:
            yield _build_star_forest(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_forest(np.hstack(buffer))


def _build_star_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[parent[non_root_mask]]}
    )
