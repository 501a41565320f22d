"""Test route analytics and graph algorithms against worked examples and brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from routelens.operators import routing, token_graph
from routelens.operators.legs import swap_legs
from routelens.operators.venue_graph import compute_venue_pagerank
from routelens.operators.venue_sets import find_frequent_venue_sets
from routelens.plans.parameters import create_parameter_df
from tests.comparing import assert_rows_equal
from tests.samples import (
    Swap,
    parse_timestamp,
    make_request,
    swaps,
    make_linear_request,
)

ROUTE_WITH_GAPS = make_request(
    [[("A", 50), ("A", 50)], [("B", 100)], [(None, 100)], [("C", 100)]],
    [],
    [[("D", 100)]],
)


def test_route_shapes_ignore_swaps_plans_and_hops_without_legs(spark):
    swaps_df = swaps(
        spark,
        [
            Swap(request=ROUTE_WITH_GAPS),
            Swap(),
            Swap(),
            Swap(),
            Swap(request=make_request([[]])),
        ],
    )
    assert_rows_equal(
        routing.profile_route_shapes(swaps_df),
        [("bsc", 2, 3, 5, 4, 1, 25.0), ("bsc", 1, 1, 1, 1, 3, 75.0)],
    )


def test_routed_share_weights_swaps_equally(spark):
    split_request = make_request(
        [[("A", 30), ("B", 10)], []], [[("B", 100), ("C", None)]]
    )
    shares_df = routing.compute_routed_share(
        swaps(
            spark, [Swap(request=split_request), Swap(), Swap(request=make_request())]
        )
    )
    assert_rows_equal(
        shares_df.drop("chain_id", "date"),
        [("A", 1.375, 68.75), ("B", 0.375, 18.75), ("C", 0.25, 12.5)],
    )


def test_routed_share_is_not_inflated_by_zero_weights_or_finer_splits(spark):
    hops = [
        [("A", 100), *[("B", 0)] * 3],
        [("A", None), *[("C", 5)] * 3],
        [("A", 0), *[("D", 0)] * 3],
        [("A", 1)],
    ]
    shares_df = routing.compute_routed_share(
        swaps(spark, [Swap(request=make_request([hop])) for hop in hops])
    )
    assert_rows_equal(
        shares_df.select("dex_name", "share"),
        [("A", 75.0), ("B", 0.0), ("C", 12.5), ("D", 12.5)],
    )


def test_transitions_do_not_cross_empty_hops_or_plan_boundaries(spark):
    transitions_df = routing.compute_transition_probabilities(
        swaps(
            spark,
            [
                Swap(request=ROUTE_WITH_GAPS),
                Swap(request=make_linear_request("A", "A")),
            ],
        )
    )
    assert_rows_equal(
        transitions_df, [("bsc", "A", "B", 2, 2 / 3), ("bsc", "A", "A", 1, 1 / 3)]
    )


def test_cooccurrence_counts_each_swap_once(spark):
    swaps_df = swaps(
        spark,
        [
            Swap(request=make_linear_request(*venues))
            for venues in ("BAB", "AB", "A", "C")
        ],
    )
    assert_rows_equal(
        routing.compute_venue_cooccurrence(swaps_df),
        [("bsc", "A", "B", 2, 3, 2, 4 / 3)],
    )


def test_top_venue_percentages_are_relative_to_all_legs_of_token_pair(spark):
    swaps_df = swaps(
        spark, [Swap(request=make_linear_request(*"DDCBA")), Swap(input_token=None)]
    )
    top_venues_df = routing.get_top_venues_per_token_pair(swap_legs(swaps_df)).select(
        "rank", "dex_name", "pair_usage", "percentage"
    )
    assert_rows_equal(
        top_venues_df, [(1, "D", 5, 40.0), (2, "A", 5, 20.0), (3, "B", 5, 20.0)]
    )


def test_reroutes_match_sequential_scan_for_order_with_many_attempts(spark):
    rng = random.Random(1)
    times = [
        f"2024-01-01 0{rng.randrange(3)}:{rng.randrange(60):02}:00" for _ in range(200)
    ]
    events = [(time, rng.choice("AAAB")) for time in times]
    attempts = defaultdict(set)
    for time, venue in events:
        attempts[time].add(venue)
    reroute_count = sum(
        attempts[prev_time] != attempts[next_time]
        for prev_time, next_time in pairwise(sorted(attempts))
    )
    rows = [
        Swap(block_time=time, request=make_linear_request(venue))
        for time, venue in events
    ]
    rows += [
        Swap(block_time="pending", request=make_linear_request("Z")),
        *[Swap(order_id="once")] * 2,
        Swap(order_id=None),
    ]
    assert_rows_equal(
        routing.count_order_reroutes(swaps(spark, rows)),
        [
            (
                "bsc",
                "o1",
                len(attempts),
                reroute_count,
                2,
                parse_timestamp(min(attempts)),
                parse_timestamp(max(attempts)),
            )
        ],
    )


def test_frequent_venue_sets_match_brute_force_counts(spark):
    rng = random.Random(2)
    baskets = [
        ("bsc", rng.choices("ABCDEFGH", k=rng.randint(1, 6))) for _ in range(200)
    ]
    baskets += [("eth", list("ABCDEF"))] * 4 + [("eth", list("XY"))] * 3
    swaps_per_chain = Counter(chain for chain, _ in baskets)
    subset_counts = Counter(
        (chain, subset)
        for chain, venues in baskets
        for size in range(2, 7)
        for subset in combinations(sorted(set(venues)), size)
    )
    expected = [
        (
            chain,
            ",".join(f'"{venue}"' for venue in subset),
            len(subset),
            count,
            count / swaps_per_chain[chain],
        )
        for (chain, subset), count in subset_counts.items()
        if count >= 4 and count * 100 >= 3 * swaps_per_chain[chain]
    ]
    swaps_df = swaps(
        spark,
        [
            Swap(chain_id=chain, request=make_linear_request(*venues))
            for chain, venues in baskets
        ],
    )
    assert_rows_equal(
        find_frequent_venue_sets(swaps_df, min_swaps=4, min_percent=3), expected
    )


@pytest.fixture(scope="module")
def token_pairs():
    """Return edges for a star with a long path attached, a sparse random graph, an isolated self-loop and other chains."""
    rng = random.Random(3)
    star_edges = [("hub", f"leaf{i}") for i in range(9)]
    path_edges = list(pairwise(["leaf0", *(f"tail{i:02}" for i in range(24))]))
    random_edges = [
        (f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(60)
    ]
    pairs = [
        ("bsc", *pair)
        for pair in [
            *star_edges,
            *star_edges,
            *path_edges,
            *random_edges,
            ("alone", "alone"),
            ("Hub", "hub "),
        ]
    ]
    return [*pairs, ("eth", "leaf1", "hub"), ("sol", "x", "x")]


def _all_pairs_distances(pairs):
    """Compute the shortest distance from each token to every reachable token using breadth-first search."""
    neighbors = defaultdict(set)
    for chain, src, dst in pairs:
        neighbors[chain, src].add(dst)
        neighbors[chain, dst].add(src)
    distances = {}
    for chain, start in neighbors:
        reachable, queue = {start: 0}, [start]
        for token in queue:
            unvisited = neighbors[chain, token] - reachable.keys()
            reachable.update(dict.fromkeys(unvisited, reachable[token] + 1))
            queue.extend(unvisited)
        distances[chain, start] = reachable
    return distances


def _make_edges(spark, pairs):
    rows = [Swap(chain, input_token=src, output_token=dst) for chain, src, dst in pairs]
    return token_graph.build_token_edges(
        swaps(spark, [*rows, Swap(input_token="half known", output_token=None)])
    )


def test_connected_components_match_bfs(spark, token_pairs):
    pairs = [*token_pairs, *(("path", f"{i:03}", f"{i + 1:03}") for i in range(300))]
    expected = [
        (*node, min(reachable), len(reachable))
        for node, reachable in _all_pairs_distances(pairs).items()
    ]
    assert_rows_equal(
        token_graph.find_connected_components(_make_edges(spark, pairs)), expected
    )


def test_hub_distances_match_bfs(spark, token_pairs):
    hubs = {"bsc": "hub", "eth": "hub", "sol": "x"}
    distances = _all_pairs_distances(token_pairs)
    expected = [
        (chain, token, hubs[chain], reachable.get(hubs[chain]))
        for (chain, token), reachable in distances.items()
    ]
    assert_rows_equal(
        token_graph.compute_hub_distances(_make_edges(spark, token_pairs)), expected
    )


def test_pagerank_matches_power_iteration(spark):
    graphs = {
        "dead ends": [[1, 3, 0, 2], [4, 0, 1, 0], [0, 0, 0, 0], [0, 0, 0, 0]],
        "no dead end": [[0, 1, 0], [0, 0, 1], [0, 5, 0]],
        "single": [[2]],
    }
    edges, expected = [], []
    for chain, counts in graphs.items():
        num_nodes = len(counts)
        edges += [
            (chain, str(i), str(j), counts[i][j])
            for i in range(num_nodes)
            for j in range(num_nodes)
            if counts[i][j]
        ]
        matrix = np.array(
            [
                (
                    np.divide(row, sum(row))
                    if any(row)
                    else np.full(num_nodes, 1 / num_nodes)
                )
                for row in counts
            ]
        )
        scores = np.full(num_nodes, 1 / num_nodes)
        for _ in range(20):
            scores = 0.15 / num_nodes + 0.85 * scores @ matrix
        expected += [
            (chain, str(node), float(score)) for node, score in enumerate(scores)
        ]
    transitions_df = create_parameter_df(
        spark,
        edges,
        "chain_id string, from_dex string, to_dex string, transitions bigint",
    )
    assert_rows_equal(compute_venue_pagerank(transitions_df), expected)
