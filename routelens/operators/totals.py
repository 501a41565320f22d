"""All-time totals per chain and venue.

Totals are sums of daily rows, so `unique_orders` counts an order once for each day it was routed.
`rollups.aggregate_period_usage` and `sketches.estimate_orders_per_period` count it only once. Percentages
are left to the store, which recomputes them for all of a chain's venues whenever it writes the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from routelens.functions.text import venue_match_key
from routelens.operators.rollups import rollup_aggregates, with_percentage
from routelens.plans.groups import most_common
from routelens.schemas import CHAIN_KEY, MEASURES, VENUE_KEY


def rebuild_totals(daily: DataFrame) -> DataFrame:
    """Recompute the totals from the daily rows alone."""
    return _add_up(_daily_contributions(daily)).drop("action")


def merge_totals(totals: DataFrame, daily: DataFrame) -> DataFrame:
    """Upsert daily rows that are not yet included in the totals.

    `action` marks each row as 'updated', 'inserted' or 'kept'. Only updated and inserted rows have `last_updated`
    set from the daily rows' `created_at`. Batches can be merged in any order or all at once.
    """
    stored = totals.select(
        *VENUE_KEY, *MEASURES, "first_seen", "last_updated", lit(False).alias("is_new")
    )
    return _add_up(stored.unionByName(_daily_contributions(daily)))


def compute_opening_balance(totals: DataFrame, merged_daily: DataFrame) -> DataFrame:
    """Subtract the already merged daily rows from the totals, clamping each measure at zero."""
    daily_sums = merged_daily.groupBy(*VENUE_KEY).agg(
        *(F.sum(measure).alias(f"counted_{measure}") for measure in MEASURES)
    )
    return totals.join(daily_sums, list(VENUE_KEY), "left").selectExpr(
        *totals.drop(*MEASURES).columns,
        *(
            f"greatest({measure} - coalesce(counted_{measure}, 0), 0) AS {measure}"
            for measure in MEASURES
        ),
    )


def canonicalize_totals(totals: DataFrame) -> DataFrame:
    """Merge the totals of each venue's name variants under the most used variant."""
    merged = totals.groupBy(
        "chain_id", venue_match_key("dex_name").alias("match_key")
    ).agg(
        most_common("dex_name", "usage_count").alias("dex_name"),
        count("*").alias("spellings"),
        *rollup_aggregates(),
        F.min("first_seen").alias("first_seen"),
    )
    return with_percentage(merged.drop("match_key"), CHAIN_KEY)


def _daily_contributions(daily: DataFrame) -> DataFrame:
    return daily.selectExpr(
        *VENUE_KEY,
        *MEASURES,
        "date AS first_seen",
        "created_at AS last_updated",
        "true AS is_new",
    )


def _add_up(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*VENUE_KEY).agg(
        *rollup_aggregates(),
        expr("min(first_seen) AS first_seen"),
        expr(
            "coalesce(max(last_updated) FILTER (WHERE is_new), max(last_updated)) AS last_updated"
        ),
        expr(
            "CASE WHEN every(is_new) THEN 'inserted' WHEN any(is_new) THEN 'updated' ELSE 'kept' END AS action"
        ),
    )
