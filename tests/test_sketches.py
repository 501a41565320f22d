"""Test sketch-based estimates against exact results."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from routelens.operators import sketches
from routelens.queries import estimates
from routelens.queries.catalog import load_sql_definition
from tests.comparing import assert_rows_equal, to_sorted_rows, run_sql
from tests.samples import Swap, swaps


@pytest.fixture(scope="module")
def exact_legs(dataset):
    return to_sorted_rows(
        run_sql(load_sql_definition("route_legs"), dataset).select(
            ["chain_id", "dex_name", "date", "order_id"]
        )
    )


@pytest.fixture(scope="module")
def many_orders(spark):
    """Return 300,000 orders over two weeks, far above sketch capacity. A has the first two thirds, B the last two thirds."""
    return spark.sql(
        """SELECT 'bsc' AS chain_id, date_add(DATE '2024-01-01', int(id % 5) + 7 * week) AS date, dex_name,
                  concat('order ', id) AS order_id
           FROM range(300000)
           LATERAL VIEW explode(array('A', 'B')) AS dex_name
           LATERAL VIEW explode(array(0, 1)) AS week
           WHERE if(dex_name = 'A', id < 200000, id >= 100000)"""
    )


def test_approx_unique_orders_within_tolerance(spark, dataset, exact_legs):
    orders = defaultdict(list)
    for chain, venue, date, order_id in exact_legs:
        for period in ("all", str(date - dt.timedelta(days=date.weekday()))):
            orders[chain, venue, period].append(order_id)
    result = to_sorted_rows(estimates.approx_unique_orders(spark, dataset))
    assert [row[:4] for row in result] == sorted(
        (*key, len(order_ids)) for key, order_ids in orders.items()
    )
    for row in result:
        assert row[4] == pytest.approx(
            len(set(orders[row[:3]]) - {None}), rel=0.03, abs=1
        )


def test_approx_top_venue_overlap_within_tolerance(spark, dataset, exact_legs):
    usage = Counter(leg[:2] for leg in exact_legs)
    orders = defaultdict(set)
    for chain, venue, _, order_id in exact_legs:
        orders[chain, venue] |= {order_id} - {None}
    pairs = []
    for chain in {chain for chain, _ in usage}:
        top_venues = sorted(
            (-count, venue)
            for (venue_chain, venue), count in usage.items()
            if venue_chain == chain
        )[:15]
        pairs += [
            (chain, *pair)
            for pair in combinations(sorted(venue for _, venue in top_venues), 2)
        ]
    result = to_sorted_rows(estimates.approx_venue_order_overlap(spark, dataset))
    assert [row[:3] for row in result] == sorted(pairs)
    for chain, venue_a, venue_b, union_size, intersection_size in result:
        exact = [
            len(orders[chain, venue_a] | orders[chain, venue_b]),
            len(orders[chain, venue_a] & orders[chain, venue_b]),
        ]
        assert [union_size, intersection_size] == pytest.approx(
            exact, abs=0.03 * exact[0]
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(many_orders):
    daily_df = sketches.build_daily_order_sketches(many_orders)
    assert daily_df.selectExpr("max(length(orders))").first()[0] < 17_000
    assert [
        row[4] for row in to_sorted_rows(sketches.estimate_orders_per_period(daily_df))
    ] == pytest.approx([200_000] * 6, rel=0.03)
    assert sketches.estimate_venue_order_overlap(many_orders).first()[
        3:
    ] == pytest.approx((300_000, 100_000), abs=9_000)


def test_sketches_count_empty_order_ids_and_ignore_nulls(spark):
    legs_df = swaps(
        spark, [Swap(order_id="", request="A"), Swap(order_id=None, request="B")]
    )
    legs_df = legs_df.withColumnRenamed("request", "dex_name")
    overall_df = sketches.estimate_orders_per_period(
        sketches.build_daily_order_sketches(legs_df)
    ).filter("period = 'all'")
    assert_rows_equal(
        overall_df, [("bsc", "A", "all", 1, 1), ("bsc", "B", "all", 1, 0)]
    )
    assert_rows_equal(
        sketches.estimate_venue_order_overlap(legs_df), [("bsc", "A", "B", 1, 0)]
    )


def test_approx_delay_quantiles_within_rank_tolerance(spark, dataset):
    exact = to_sorted_rows(
        run_sql(load_sql_definition("exact_landing_delays"), dataset)
    )
    for row, (*key, delays) in zip(
        to_sorted_rows(estimates.approx_delay_quantiles(spark, dataset)),
        exact,
        strict=True,
    ):
        assert row[:4] == (*key, len(delays), delays[-1])
        rank_tolerance = 1 + len(delays) / sketches.QUANTILE_ACCURACY
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert estimate in delays
            first_rank = bisect_left(delays, estimate) + 1
            last_rank = bisect_right(delays, estimate)
            assert (
                first_rank - rank_tolerance
                <= quantile * len(delays)
                <= last_rank + rank_tolerance
            )


def test_approx_heavy_hitter_pairs_within_tolerance(spark, dataset):
    exact = {
        row[:3]: row[3:]
        for row in to_sorted_rows(
            run_sql(load_sql_definition("exact_token_pair_counts"), dataset)
        )
    }
    reported = {
        row[:3]: row[3:]
        for row in to_sorted_rows(estimates.approx_heavy_token_pairs(spark, dataset))
    }
    assert {
        pair for pair, (count, total) in exact.items() if count >= 0.01 * total
    } <= reported.keys()
    for pair, (estimate, reported_total) in reported.items():
        count, total = exact[pair]
        assert reported_total == total and count >= 0.005 * total
        assert estimate == pytest.approx(count, abs=0.00125 * total)


def test_finds_heavy_hitters_when_distinct_pairs_exceed_sketch_counters(spark):
    swaps_df = spark.range(100_000).selectExpr(
        "'bsc' AS chain_id",
        "CASE WHEN id % 100 = 0 THEN '1:🪶' WHEN id % 250 = 1 THEN '1:' ELSE string(id) END AS input_token",
        "if(id % 250 = 1, '🪶', '') AS output_token",
    )
    [(_, *pair, estimate, total)] = to_sorted_rows(
        sketches.find_heavy_hitter_pairs(swaps_df)
    )
    assert (pair, total) == (["1:🪶", ""], 100_000) and estimate == pytest.approx(
        1000, abs=125
    )
