"""Frequent itemset mining over venues, using pattern growth across all chains at once."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    size,
    sort_array,
)

from routelens.operators.routing import venue_baskets
from routelens.plans.columns import union_by_name
from routelens.plans.groups import skew_join_aggregate, with_group_total
from routelens.plans.scratch import materialize, materialize_and_count
from routelens.schemas import CHAIN_KEY

MIN_SWAPS = 10
MIN_PERCENT = 1

_CHAIN_SIZE_COLUMNS = ("chain_id", "chain_swaps")


def find_frequent_venue_sets(
    swaps_df: DataFrame, min_swaps: int = MIN_SWAPS, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Find sets of two or more venues that appear in at least `min_swaps` and `min_percent` of a chain's swaps.

    Itemsets grow by one venue per pass. Each intermediate row holds a frequent prefix (`members`) and the
    suffix of venues that follow it in some baskets (`rest`), and identical rows are aggregated. Only frequent
    itemsets are extended, which avoids enumerating every subset of a long route.
    """
    is_frequent = (col("swaps") >= min_swaps) & (
        col("swaps") * 100 >= col("chain_swaps") * min_percent
    )
    baskets_df = with_group_total(
        materialize(venue_baskets(swaps_df)), CHAIN_KEY, "swaps", "chain_swaps"
    )
    prefixes_df = _extend(_prune_infrequent_venues(baskets_df, is_frequent))

    frequent_dfs = []
    for set_size in count(2):
        candidates_df = _extend(
            materialize(
                _add_up(prefixes_df.filter("size(rest) > 0"), "members", "rest")
            )
        )
        frequent_df, frequent_count = materialize_and_count(
            _add_up(candidates_df, "members").filter(is_frequent)
        )
        frequent_dfs.append(frequent_df)
        # A frequent itemset of the next size requires set_size + 1 frequent subsets of this size.
        if frequent_count <= set_size:
            break
        prefixes_df = candidates_df.join(frequent_df, ["chain_id", "members"], "semi")

    return union_by_name(frequent_dfs).select(
        "chain_id",
        format_string('"%s"', array_join("members", '","')).alias("venues"),
        size("members").alias("set_size"),
        expr("swaps AS swap_count"),
        expr("swaps / chain_swaps AS support"),
    )


def _prune_infrequent_venues(baskets_df: DataFrame, is_frequent: Column) -> DataFrame:
    """Drop infrequent venues, aggregate the many baskets that become identical and add an empty `members` prefix.

    At 1% minimum support, a chain's frequent venues number at most 100 times its average venues per route.
    """
    frequent_venues_df = _add_up(
        baskets_df.withColumn("venue", explode("venues")), "venue"
    ).filter(is_frequent)
    frequent_by_chain_df = frequent_venues_df.groupBy(*CHAIN_KEY).agg(
        collect_list("venue").alias("popular")
    )
    retained_venues = sort_array(array_intersect("venues", "popular"))
    pruned_df = skew_join_aggregate(
        baskets_df, frequent_by_chain_df, CHAIN_KEY
    ).withColumn("rest", retained_venues)
    return _add_up(pruned_df, "rest").withColumn(
        "members", array().cast("array<string>")
    )


def _extend(prefixes_df: DataFrame) -> DataFrame:
    """Emit one row per venue in `rest`, appending it to `members` and keeping the venues after it as `rest`."""
    return prefixes_df.selectExpr("*", "posexplode(rest) AS (place, venue)").selectExpr(
        *_CHAIN_SIZE_COLUMNS,
        "swaps",
        "array_append(members, venue) AS members",
        "slice(rest, place + 2, size(rest)) AS rest",
    )


def _add_up(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*_CHAIN_SIZE_COLUMNS, *group_cols).agg(
        F.sum("swaps").alias("swaps")
    )
