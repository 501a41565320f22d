import re

import pytest

from routelens.functions.text import fingerprint
from routelens.functions.times import parse_block_time
from routelens.operators import rollups
from routelens.operators.legs import SwapFilter, swap_legs
from routelens.operators.totals import merge_totals, rebuild_totals
from routelens.plans.parameters import create_parameter_df
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import (
    DAY1,
    DAY2,
    DAY3,
    EXCLUDED,
    WORKED_EXAMPLE,
    Swap,
    parse_timestamp,
    make_request,
    swaps,
    table,
    make_linear_request,
)


@pytest.fixture
def legs(spark):
    return swap_legs(
        SwapFilter(["bsc", "eth"], EXCLUDED).apply(swaps(spark, WORKED_EXAMPLE))
    )


def test_hourly_usage(legs):
    assert_rows_equal(
        rollups.aggregate_hourly_usage(legs),
        [
            ("bsc", DAY1, 0, "A", 2, 160, 1),
            ("bsc", DAY1, 0, "B", 1, 40, 1),
            ("bsc", DAY1, 1, "A", 2, 200, 1),
            ("bsc", DAY1, 1, "B", 1, 100, 1),
            ("bsc", DAY1, 1, "C", 1, 100, 1),
            ("bsc", DAY2, 0, "A", 1, 100, 1),
            ("eth", DAY1, 0, "A", 1, 100, 1),
        ],
    )


def test_daily_share(legs):
    assert_rows_equal(
        rollups.compute_daily_share(legs),
        [
            ("bsc", DAY1, "A", 4, 360, 1, 57.14),
            ("bsc", DAY1, "B", 2, 140, 2, 28.57),
            ("bsc", DAY1, "C", 1, 100, 1, 14.29),
            ("bsc", DAY2, "A", 1, 100, 1, 100.0),
            ("eth", DAY1, "A", 1, 100, 1, 100.0),
        ],
    )


def test_period_share_counts_an_order_once_across_days(legs):
    assert_rows_equal(
        rollups.period_share(legs),
        [
            ("bsc", "A", 5, 460, 1, 62.5),
            ("bsc", "B", 2, 140, 2, 25.0),
            ("bsc", "C", 1, 100, 1, 12.5),
            ("eth", "A", 1, 100, 1, 100.0),
        ],
    )


def test_combined_aggregation_matches_hourly_and_daily_rollups(legs):
    combined_df = rollups.aggregate_hourly_and_daily_usage(legs)
    assert_tables_equal(
        combined_df.filter("hour IS NOT NULL"), rollups.aggregate_hourly_usage(legs)
    )
    assert_tables_equal(
        combined_df.filter("hour IS NULL").drop("hour"),
        rollups.aggregate_daily_usage(legs),
    )


def test_distinct_order_kpis(legs):
    assert_rows_equal(
        rollups.compute_distinct_order_kpis(legs).filter("chain_id = 'bsc'"),
        [
            ("bsc", "2024-01-01", 7, 2, 4, 2, 2.0),
            ("bsc", "2024-01-02", 1, 1, 1, 0, 1.0),
            ("bsc", "all", 8, 2, 5, 2, 2.5),
        ],
    )


def test_distinct_order_shuffle_partitions_scale_with_leg_count(spark, monkeypatch):
    monkeypatch.setattr("routelens.plans.sizing.ROWS_PER_TASK", 10)
    bot_swaps = [
        Swap(order_id="bot", request=make_linear_request(f"venue {i}"))
        for i in range(100)
    ]
    other_swaps = [
        Swap(date=day, order_id=f"o{i}") for i in range(50) for day in (DAY1, DAY2)
    ]
    kpis_df = rollups.compute_distinct_order_kpis(
        swap_legs(swaps(spark, bot_swaps + other_swaps))
    )
    plan = kpis_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*order_id.*, (\d+)\)", plan) == [
        "20",
        "20",
    ]
    expected = [
        ("2024-01-01", 150, 51, 150, 1),
        ("2024-01-02", 50, 50, 50, 0),
        ("all", 200, 51, 200, 1),
    ]
    assert_rows_equal(kpis_df.drop("chain_id", "overcount"), expected)


def test_rollups_handle_missing_weights_and_order_ids(spark):
    legs_df = swap_legs(
        swaps(
            spark,
            [Swap(order_id=None, request=make_request([[("A", None), ("B", "x")]]))],
        )
    )
    assert_rows_equal(
        rollups.aggregate_period_usage(legs_df),
        [("bsc", "A", 1, 0, 0), ("bsc", "B", 1, 0, 0)],
    )
    assert_rows_equal(
        rollups.compute_distinct_order_kpis(legs_df).filter("selection = 'all'"),
        [("bsc", "all", 2, 0, 0, 0, None)],
    )


def test_percentages_round_half_up_and_are_null_for_zero_total(spark):
    rows = [
        ("half", 201),
        ("half", 19799),
        ("huge", 201 * 10**9),
        ("huge", 19799 * 10**9),
        ("zero", 0),
    ]
    shares_df = rollups.with_percentage(
        create_parameter_df(spark, rows, "chain_id string, usage_count bigint"),
        ["chain_id"],
    )
    assert_rows_equal(
        shares_df.select("percentage"), [(1.01,), (99.0,), (1.01,), (99.0,), (None,)]
    )


def test_parse_block_time(spark):
    valid_times = {
        "2024-01-01 10:20:30": parse_timestamp("10:20:30"),
        "  2024-01-01T10:20:30.25Z ": parse_timestamp("10:20:30.250"),
        "2024-01-01T00:20:30+05:30": parse_timestamp("2023-12-31 18:50:30"),
        "2024-01-01 23:20:30.1234567-01:00": parse_timestamp(
            "2024-01-02 00:20:30.123456"
        ),
    }
    invalid_times = [
        None,
        "",
        "pending",
        "now",
        "2024-01-01",
        "2024-01-01 10:20",
        "2024-1-1 10:20:30",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "0000-00-00 00:00:00",
        "2024-01-01 10:20:30 UTC",
        "2024-01-01 10:20:30\n",
    ]
    swaps_df = swaps(
        spark, [Swap(block_time=text) for text in [*valid_times, *invalid_times]]
    )
    expected = [*valid_times.items(), *((text, None) for text in invalid_times)]
    assert_rows_equal(
        swaps_df.select("block_time", parse_block_time("block_time")), expected
    )


def test_deduplication_removes_only_exact_duplicates(spark):
    swap = Swap(order_id=None, request=make_linear_request("A", "A"))
    rows = [
        swap,
        swap,
        swap._replace(file_id=2),
        swap._replace(order_id=""),
        swap._replace(request=swap.request + " "),
    ]
    assert_rows_equal(
        rollups.deduplicated_daily_usage(swaps(spark, rows)),
        [("bsc", DAY1, "A", 6, 600, 1, 4)],
    )


def test_fingerprints_do_not_collide_for_similar_rows(spark):
    rows = [
        (None, None),
        ("", None),
        (None, ""),
        ("", ""),
        ("a:", "b"),
        ("a", ":b"),
        ("a:b", None),
        (None, "a:b"),
    ]
    fingerprints_df = create_parameter_df(spark, rows, "a string, b string").select(
        fingerprint("a", "b")
    )
    assert fingerprints_df.distinct().count() == len(rows)


def test_merge_updates_timestamp_only_on_changed_rows(spark):
    old_ts = parse_timestamp("01:00")
    new_ts = parse_timestamp("02:00")
    stored_df = table(
        spark,
        "stored_totals",
        [("bsc", "A", 5, 50, 2, DAY2, old_ts), ("bsc", "B", 2, 20, 1, None, old_ts)],
    )
    batch_df = table(
        spark,
        "stored_daily",
        [("bsc", DAY1, "A", 1, 10, 1, new_ts), ("bsc", DAY3, "C", 2, 0, 0, new_ts)],
    )
    assert_rows_equal(
        rollups.with_percentage(merge_totals(stored_df, batch_df), ["chain_id"]),
        [
            ("bsc", "A", 6, 60, 3, DAY1, new_ts, "updated", 60.0),
            ("bsc", "B", 2, 20, 1, None, old_ts, "kept", 20.0),
            ("bsc", "C", 2, 0, 0, DAY3, new_ts, "inserted", 20.0),
        ],
    )


@pytest.mark.parametrize("days", [(DAY1, DAY2), (DAY2, DAY1)])
def test_incremental_merge_matches_full_rebuild(spark, legs, days):
    daily_df = rollups.aggregate_daily_usage(legs).selectExpr(
        "*", "timestamp_seconds(0) AS created_at"
    )
    totals_df = table(spark, "stored_totals", [])
    for day in days:
        totals_df = merge_totals(totals_df, daily_df.filter(daily_df["date"] == day))
    assert_tables_equal(totals_df.drop("action"), rebuild_totals(daily_df))
