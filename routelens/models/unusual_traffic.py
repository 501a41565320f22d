"""Anomaly detection that flags tokens and orders resembling test or bot traffic as exclusion candidates.

Baselines are estimated per chain from non-excluded traffic. Each signal is a surprisal: -log10 of the
probability that normal traffic is at least as extreme. The score of a subject (a token or order) is its
highest surprisal, and it is a candidate if that score is significant at the 0.001 level after Bonferroni
correction for the number of subjects on the chain. A behavior only counts if it occurs in at least half of
the subject's observations, because with enough swaps even a tiny deviation would be significant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log10,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from routelens.functions.times import DAY, MINUTE, parse_block_time
from routelens.operators.legs import SwapFilter, with_route
from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import materialize, scratch_scope
from routelens.schemas import CHAIN_KEY, ORDER_KEY, TOKEN_PAIR_KEY

FALSE_ALARM_RATE = 0.001

# Minimum share of trades in one direction for a token to count as one-way. A buy-heavy token launch stays below it.
ONE_WAY_SHARE = 0.95

# Two consecutive intervals between trades match if they differ by at most this fraction of their sum. For random
# (Poisson) arrivals at any rate, this is also the probability of a match.
PERIODICITY_TOLERANCE = 0.1

# SQL predicates for behaviors that are rare in real trades. A token is suspicious if its swaps match too often.
TOKEN_BEHAVIORS = {
    "swaps_with_itself": "input_token = output_token",
    "has_no_route": "size(venues) = 0",
    "has_no_order": "coalesce(order_id, '') = ''",
}

_TOKEN_KEYS = ["chain_id", "token"]


def score_traffic(swaps: DataFrame, swap_filter: SwapFilter) -> DataFrame:
    """Return `score`, the strongest `signal` and `is_candidate` for each token and order on the configured chains.

    Excluded tokens are also scored and flagged as `already_excluded`, to show what the signals would detect.
    """
    routed = with_route(swaps.filter(swap_filter.chain_is_configured()))
    epoch_second = unix_seconds(parse_block_time("block_time")).alias("second")
    behavior_counts = [
        count_if(expr(condition)).alias(behavior)
        for behavior, condition in TOKEN_BEHAVIORS.items()
    ]
    with scratch_scope(swaps.sparkSession) as materialize_result:
        per_second = routed.groupBy(*TOKEN_PAIR_KEY, "order_id", epoch_second).agg(
            count("*").alias("swap_count"), *behavior_counts
        )
        per_second = materialize(per_second)
        # Count an order's swaps of one pair as one trade, so a bot doesn't get the tokens it trades flagged as tests.
        trades = per_second.groupBy(
            *TOKEN_PAIR_KEY,
            "order_id",
            expr("if(order_id <> '', NULL, second) AS unordered_at"),
        )
        trades = materialize(
            trades.agg(*_count_aggregations(), F.min("second").alias("second"))
        )
        return materialize_result(
            _score_tokens(trades, swap_filter).unionByName(
                _score_orders(trades, per_second, swap_filter)
            )
        )


def _score_tokens(trades: DataFrame, swap_filter: SwapFilter) -> DataFrame:
    """Score each token's behavior rates against its chain's baseline, and its direction and timing against chance."""
    token_trades = trades.selectExpr(
        "*",
        "explode(array_compact(array_distinct(array(input_token, output_token)))) AS token",
    )
    token_stats = materialize(
        token_trades.groupBy(*_TOKEN_KEYS)
        .agg(
            *_count_aggregations(),
            expr("count_if(NOT token <=> output_token) AS sold"),
            expr("count_if(NOT token <=> input_token) AS bought"),
        )
        .join(_score_periodicity(token_trades, _TOKEN_KEYS), _TOKEN_KEYS, "left")
        .withColumn(
            "already_excluded", col("token").isin(list(swap_filter.excluded_tokens))
        )
    )
    baselines = token_stats.groupBy(*CHAIN_KEY).agg(
        count("*").alias("subjects"),
        *(
            _baseline_rate(behavior, "swap_count").alias(f"{behavior}_rate")
            for behavior in TOKEN_BEHAVIORS
        ),
    )
    signals = {
        behavior: _rate_surprisal(
            col(behavior), col("swap_count"), col(f"{behavior}_rate")
        )
        for behavior in TOKEN_BEHAVIORS
    }
    dominant_side_count = greatest("sold", "bought")
    total_count = expr("sold + bought")
    signals["trades_one_way"] = _rate_surprisal(
        dominant_side_count, total_count, lit(0.5), ONE_WAY_SHARE
    )
    signals["runs_on_a_timer"] = zeroifnull("timer_surprise")
    return _select_strongest_signal(
        skew_join_aggregate(token_stats, baselines, CHAIN_KEY),
        "token",
        "token",
        signals,
    )


def _score_orders(
    trades: DataFrame, per_second: DataFrame, swap_filter: SwapFilter
) -> DataFrame:
    """Score each order's swap and token pair counts against a geometric tail, and its timing against chance.

    The tail is fitted to the share of orders with a count above one, which a single bot can't distort.
    """
    order_stats = materialize(
        trades.filter("order_id <> ''")
        .groupBy(*ORDER_KEY)
        .agg(
            F.sum("swap_count").alias("swap_count"),
            count("*").alias("pair_count"),
            every(~coalesce(swap_filter.tokens_are_allowed(), lit(True))).alias(
                "already_excluded"
            ),
        )
        .join(
            _score_periodicity(per_second.filter("order_id <> ''"), ORDER_KEY),
            list(ORDER_KEY),
            "left",
        )
    )
    count_cols = {"repeats_often": "swap_count", "trades_many_pairs": "pair_count"}
    baselines = order_stats.groupBy(*CHAIN_KEY).agg(
        count("*").alias("subjects"),
        *(
            _baseline_rate(f"int({column} > 1)", "1").alias(f"{column}_rate")
            for column in count_cols.values()
        ),
    )
    signals = {
        signal: expr(f"({column} - 1) * -log10({column}_rate)")
        for signal, column in count_cols.items()
    }
    signals["runs_on_a_timer"] = zeroifnull("timer_surprise")
    return _select_strongest_signal(
        skew_join_aggregate(order_stats, baselines, CHAIN_KEY),
        "order",
        "order_id",
        signals,
    )


def _score_periodicity(events: DataFrame, subject_keys: Sequence[str]) -> DataFrame:
    """Compute the surprisal of how often the intervals before and after each of a subject's trade timestamps match.

    Comparing only adjacent intervals detects any period, and a missed event affects just two comparisons. The window
    is partitioned by week, so no task sorts more than a week of seconds for the busiest subject. Interval pairs
    totaling a minute or less are ignored, since the chain's block cadence alone makes them match.
    """
    window = Window.partitionBy(
        *subject_keys, floor(col("second") / (7 * DAY))
    ).orderBy("second")
    prev_gap = col("second") - lag("second").over(window)
    next_gap = lead("second").over(window) - col("second")
    timestamps = events.select(*subject_keys, "second").dropna().distinct()
    intervals = timestamps.select(
        *subject_keys,
        (prev_gap + next_gap).alias("both"),
        F.abs(prev_gap - next_gap).alias("difference"),
    )
    match_count = count_if(col("difference") <= col("both") * PERIODICITY_TOLERANCE)
    surprisal = _rate_surprisal(match_count, count("*"), lit(PERIODICITY_TOLERANCE))
    return (
        intervals.filter(col("both") > MINUTE)
        .groupBy(*subject_keys)
        .agg(surprisal.alias("timer_surprise"))
    )


def _count_aggregations() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("swap_count", *TOKEN_BEHAVIORS)]


def _baseline_rate(hits: str, trials: str) -> Column:
    """Aggregate the hit rate over non-excluded subjects, with Laplace smoothing to avoid rates of 0 and 1."""
    return expr(
        f"(sum(if(already_excluded, 0, {hits})) + 1) / (sum(if(already_excluded, 0, {trials})) + 2)"
    )


def _rate_surprisal(
    hits: Column, trials: Column, baseline: Column, min_share: float = 0.5
) -> Column:
    """Return the Chernoff-bound surprisal of at least `hits` in `trials` at rate `baseline`; 0 below `min_share`."""
    rate = try_divide(hits, trials)
    miss_term = coalesce((trials - hits) * log10((1 - rate) / (1 - baseline)), lit(0.0))
    return when(
        (rate > baseline) & (rate >= min_share),
        hits * log10(rate / baseline) + miss_term,
    ).otherwise(0.0)


def _select_strongest_signal(
    subjects: DataFrame, subject_type: str, id_col: str, signals: Mapping[str, Column]
) -> DataFrame:
    signal_structs = [
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in signals.items()
    ]
    return subjects.withColumn("strongest", greatest(*signal_structs)).selectExpr(
        "chain_id",
        f"'{subject_type}' AS subject_type",
        f"{id_col} AS subject",
        "swap_count",
        "strongest.score AS score",
        "if(strongest.score > 0, strongest.name, NULL) AS signal",
        f"strongest.score > log10(subjects / {FALSE_ALARM_RATE}D) AS is_candidate",
        "already_excluded",
    )
