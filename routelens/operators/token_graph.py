"""Algorithms on each chain's token graph, where tokens are vertices and traded pairs are edges.

Both algorithms iterate to convergence and checkpoint to shared storage, so losing an executor costs
at most one iteration. The edges of a high-degree vertex are only aggregated or joined, never collected.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from routelens.plans.columns import union_by_name
from routelens.plans.groups import skew_join_aggregate, most_common
from routelens.plans.scratch import materialize, materialize_and_count, release
from routelens.schemas import CHAIN_KEY, TOKEN_PAIR_KEY

_TOKEN_KEY = ["chain_id", "token"]


def build_token_edges(swaps: DataFrame) -> DataFrame:
    """Build distinct (`token`, `partner`) edges in both directions for each traded pair. Self-loops are kept."""
    pairs = swaps.select(*TOKEN_PAIR_KEY).dropna()
    symmetric_edges_expr = "stack(2, input_token, output_token, output_token, input_token) AS (token, partner)"
    return pairs.selectExpr("chain_id", symmetric_edges_expr).distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each token's connected `component`, labeled by its minimum token, and the component size.

    The graph is contracted until no edges remain: each token is merged into a nearby high-degree token, which
    inherits its edges. Stars collapse in one iteration and paths shrink by a constant factor per iteration.
    """
    mappings, remaining_edges = [], materialize(edges)
    for iteration in count():
        mappings.append(
            materialize(_choose_representatives(remaining_edges, iteration))
        )
        contracted_edges, edge_count = materialize_and_count(
            _contract_edges(remaining_edges, mappings[-1])
        )
        release(remaining_edges)
        remaining_edges = contracted_edges
        if not edge_count:
            break

    roots = materialize(
        reduce(lambda acc, mapping: _compose_mappings(mapping, acc), reversed(mappings))
    )
    release(remaining_edges, *mappings)
    components = roots.groupBy("chain_id", "leader").agg(
        F.min("token").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join_aggregate(roots, components, ["chain_id", "leader"]).select(
        *_TOKEN_KEY, "component", "component_size"
    )


def compute_hub_distances(edges: DataFrame) -> DataFrame:
    """Compute each token's `hops` from the chain's `hub`, its token with the most neighbors; null if unreachable.

    Uses breadth-first search. Edges are symmetric, so only the last two levels can be revisited.
    """
    edges = materialize(edges)
    degrees = materialize(
        edges.groupBy(*_TOKEN_KEY).agg(expr("count_if(token <> partner) AS partners"))
    )
    hubs = materialize(
        degrees.groupBy(*CHAIN_KEY).agg(most_common("token", "partners").alias("token"))
    )

    levels = [hubs]
    while True:
        neighbors = (
            edges.join(levels[-1], _TOKEN_KEY)
            .selectExpr("chain_id", "partner AS token")
            .distinct()
        )
        level, level_size = materialize_and_count(
            neighbors.join(union_by_name(levels[-2:]), _TOKEN_KEY, "anti")
        )
        if not level_size:
            break
        levels.append(level)
    release(edges, level)

    distances = union_by_name(
        level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
    )
    hub_distances = degrees.join(distances, _TOKEN_KEY, "left").join(
        hubs.toDF("chain_id", "hub"), "chain_id"
    )
    return hub_distances.select(*_TOKEN_KEY, "hub", "hops")


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each token a `leader` by twice mapping it to the highest-degree token among itself and its neighbors.

    Ties are broken by a hash salted with the iteration, so adversarial token names can't slow convergence.
    """
    degrees = edges.groupBy(*_TOKEN_KEY).agg(F.count("*").alias("degree"))
    candidates = skew_join_aggregate(edges, degrees, _TOKEN_KEY).unionByName(
        degrees.withColumn("partner", col("token"))
    )
    best_candidate = F.max(
        struct("degree", xxhash64("token", lit(iteration)), "token")
    )["token"]
    mapping = (
        candidates.groupBy("chain_id", "partner")
        .agg(best_candidate)
        .toDF(*_TOKEN_KEY, "leader")
    )
    return _compose_mappings(mapping, mapping)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two token-to-leader mappings. A leader missing from `second` maps to itself."""
    joined = skew_join_aggregate(
        first,
        second.toDF("chain_id", "leader", "next_leader"),
        ["chain_id", "leader"],
        "left",
    )
    return joined.selectExpr(*_TOKEN_KEY, "coalesce(next_leader, leader) AS leader")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their leaders, dropping self-loops and duplicates."""
    return (
        edges.join(mapping, _TOKEN_KEY)
        .join(
            mapping.toDF("chain_id", "partner", "partner_leader"),
            ["chain_id", "partner"],
        )
        .filter("leader <> partner_leader")
        .selectExpr("chain_id", "leader AS token", "partner_leader AS partner")
        .distinct()
    )
