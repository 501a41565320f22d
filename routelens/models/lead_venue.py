"""Prediction of the lead venue, the first venue in a token pair's route.

The prediction is a weighted vote across four levels: pair, input token, output token and chain. Each votes for
its most frequent lead venue in the training swaps, weighted by that venue's smoothed share, so rare pairs back
off to their tokens and unseen tokens to their chain. The model is four count tables, which scale with the
number of tokens, unlike a dense classifier over all tokens and venues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, expr, get, struct

from routelens.operators.legs import get_routed_swaps
from routelens.plans.groups import skew_join_aggregate, most_common
from routelens.plans.scratch import materialize
from routelens.schemas import CHAIN_KEY, TOKEN_PAIR_KEY

# Grouping key and base weight of each vote. More specific keys get higher weights.
VOTE_SPECS = {
    "pair_vote": (TOKEN_PAIR_KEY, 2.0),
    "input_vote": (("chain_id", "input_token"), 1.0),
    "output_vote": (("chain_id", "output_token"), 1.0),
    "chain_vote": (CHAIN_KEY, 0.25),
}

# Pseudo-count added to the denominator to down-weight votes based on few swaps.
_VOTE_SMOOTHING = 2


def count_swaps_by_lead(swaps: DataFrame, trained_until: dt.date) -> DataFrame:
    """Count `swaps` per token pair and `lead` venue, split into `training` and held-out dates."""
    leads = get_routed_swaps(swaps.dropna(subset=list(TOKEN_PAIR_KEY))).select(
        *TOKEN_PAIR_KEY,
        get("venues", 0).alias("lead"),
        (col("date") <= trained_until).alias("training"),
    )
    return leads.groupBy(*leads.columns).agg(count("*").alias("swaps"))


def predict_leads(train_counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's `predicted_dex` and `baseline_dex` (its chain's most common lead); null for unseen chains."""
    for vote_col, (group_keys, base_weight) in VOTE_SPECS.items():
        weight = F.max("swaps") * base_weight / (F.sum("swaps") + _VOTE_SMOOTHING)
        votes = (
            train_counts.groupBy(*group_keys, "lead")
            .agg(F.sum("swaps").alias("swaps"))
            .groupBy(*group_keys)
            .agg(
                struct(
                    most_common("lead", "swaps").alias("lead"), weight.alias("weight")
                ).alias(vote_col)
            )
        )
        pairs = skew_join_aggregate(pairs, votes, group_keys, "left")
    return pairs.withColumn("votes", array_compact(array(*VOTE_SPECS))).selectExpr(
        *TOKEN_PAIR_KEY,
        """array_min(transform(votes, vote -> struct(
               -aggregate(votes, 0D, (total, other) -> total + if(other.lead = vote.lead, other.weight, 0)),
               vote.lead AS lead))).lead AS predicted_dex""",
        "chain_vote.lead AS baseline_dex",
    )


def evaluate_lead_venues(swaps: DataFrame, trained_until: dt.date) -> DataFrame:
    """Train through `trained_until`, then count correct model and baseline predictions per pair on later swaps."""
    counts = materialize(count_swaps_by_lead(swaps, trained_until))
    test_counts = counts.filter("NOT training")
    predictions = predict_leads(
        counts.filter("training"), test_counts.select(*TOKEN_PAIR_KEY).distinct()
    )
    return (
        test_counts.join(predictions, list(TOKEN_PAIR_KEY))
        .groupBy(*TOKEN_PAIR_KEY, "predicted_dex")
        .agg(
            expr("sum(swaps) AS swap_count"),
            expr("sum(if(lead = predicted_dex, swaps, 0)) AS hits"),
            expr("sum(if(lead = baseline_dex, swaps, 0)) AS baseline_hits"),
        )
    )
