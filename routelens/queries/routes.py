"""Queries on route structure and on the token and venue graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routelens.operators import routing, token_graph, venue_graph, venue_sets
from routelens.operators.legs import has_no_excluded_tokens
from routelens.queries.inputs import get_filtered_legs, get_filtered_swaps
from routelens.sources.dataset import Dataset, open_dataset


def route_shape_profile(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Profile route complexity by grouping swaps on plan count, depth, leg count and venue count."""
    return routing.profile_route_shapes(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def routed_share(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute daily venue shares weighted by each venue's fraction of a swap, so split routes can't inflate them."""
    return routing.compute_routed_share(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def token_pair_venue_leaders(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return the top three venues by routing share for each token pair."""
    return routing.get_top_venues_per_token_pair(
        get_filtered_legs(open_dataset(spark, dataset))
    )


def venue_cooccurrence(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return the venue pairs that co-occur in swaps, with their lift."""
    return routing.compute_venue_cooccurrence(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def venue_hop_transitions(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute counts and probabilities of venue-to-venue transitions within routes."""
    return routing.compute_transition_probabilities(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def order_reroutes(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Count venue changes for each order that was routed more than once."""
    return routing.count_order_reroutes(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def frequent_venue_sets(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Find frequent itemsets, of any size, of venues used in the same route."""
    return venue_sets.find_frequent_venue_sets(
        get_filtered_swaps(open_dataset(spark, dataset))
    )


def venue_pagerank(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute each venue's PageRank centrality in multi-hop routes."""
    return venue_graph.compute_venue_pagerank(
        routing.hop_transitions(get_filtered_swaps(open_dataset(spark, dataset)))
    )


def token_components(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Find the connected components of each chain's token graph to identify isolated markets."""
    return token_graph.find_connected_components(
        _build_token_edges(open_dataset(spark, dataset))
    )


def token_hub_distance(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Compute the hop distance over traded pairs from each token to its chain's hub token."""
    return token_graph.compute_hub_distances(
        _build_token_edges(open_dataset(spark, dataset))
    )


def _build_token_edges(data: Dataset) -> DataFrame:
    return token_graph.build_token_edges(
        data.table("swaps").filter(has_no_excluded_tokens(data.excluded_tokens))
    )
