"""PageRank on each chain's venue graph, whose edges connect consecutive hops in a route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, when

from routelens.plans.groups import skew_join_aggregate, with_group_total
from routelens.plans.scratch import materialize, release, scratch_scope
from routelens.schemas import CHAIN_KEY, VENUE_KEY

ITERATIONS = 20
DAMPING = 0.85

# Limits query plan depth and the recomputation needed after an executor is lost.
_CHECKPOINT_INTERVAL = 5

# A virtual node per chain. It can't collide with a venue because double quotes are stripped from venue names.
_TELEPORT_NODE = '"pool"'


def compute_venue_pagerank(
    transitions_df: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute weighted PageRank from `from_dex`, `to_dex` and `transitions`. Scores sum to 1 per chain.

    Uniformly distributed mass (random jumps and the scores of dangling nodes) is routed through a teleport
    node, so each iteration takes one join and one aggregation, with no separate pass for that mass.
    """
    with scratch_scope(transitions_df.sparkSession) as materialize_result:
        return materialize_result(
            _run_power_iterations(
                materialize(
                    _build_edges_with_teleport_node(materialize(transitions_df))
                ),
                iterations,
                damping,
            )
        )


def _run_power_iterations(
    edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    is_teleport_node = col("dex_name") == _TELEPORT_NODE
    contribution = col("share") * (
        col("score") * damping + when(is_teleport_node, 1 - damping).otherwise(0)
    )
    target_key = ["chain_id", col("to_dex").alias("dex_name")]

    checkpoint_df = scores_df = (
        edges_df.filter(is_teleport_node)
        .groupBy(*target_key)
        .agg(F.sum("share").alias("score"))
    )
    for iteration in range(1, iterations + 1):
        scores_df = (
            skew_join_aggregate(edges_df, scores_df, VENUE_KEY)
            .groupBy(*target_key)
            .agg(F.sum(contribution).alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores_df = materialize(scores_df)
            release(checkpoint_df)
            checkpoint_df = scores_df
    return scores_df.filter(~is_teleport_node)


def _build_edges_with_teleport_node(transitions_df: DataFrame) -> DataFrame:
    """Build edges from `dex_name` to `to_dex`, each weighted by its `share` of the source node's score.

    The teleport node links to all venues with equal weight. Every edge into a dangling node is mirrored to
    the teleport node, so its score always equals the total score of the dangling nodes. A zero-weight
    self-loop keeps it in the scores when there are no dangling nodes.
    """
    transition_edges_df = with_group_total(
        transitions_df, ["chain_id", "from_dex"], "transitions"
    ).selectExpr(
        "chain_id",
        "from_dex AS dex_name",
        "to_dex",
        "transitions / group_total AS share",
    )
    venues_df = materialize(
        transitions_df.selectExpr(
            "chain_id", "stack(2, from_dex, false, to_dex, true) AS (to_dex, is_target)"
        )
        .groupBy("chain_id", "to_dex")
        .agg(every("is_target").alias("dead_end"))
    )
    teleport_df = (
        venues_df.groupBy(*CHAIN_KEY)
        .agg((1 / count("*")).alias("share"))
        .withColumn("dex_name", lit(_TELEPORT_NODE))
    )
    edges_to_venues_df = transition_edges_df.unionByName(
        skew_join_aggregate(venues_df, teleport_df, CHAIN_KEY).select(
            *transition_edges_df.columns
        )
    )
    edges_to_teleport_df = (
        edges_to_venues_df.join(
            venues_df.filter("dead_end"), ["chain_id", "to_dex"], "semi"
        )
        .select(*VENUE_KEY, "share")
        .unionByName(teleport_df.withColumn("share", lit(0.0)))
        .groupBy(*VENUE_KEY)
        .agg(F.sum("share").alias("share"))
    )
    return edges_to_venues_df.unionByName(
        edges_to_teleport_df.withColumn("to_dex", lit(_TELEPORT_NODE))
    )
