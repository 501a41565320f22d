import datetime as dt

import pytest

from routelens.operators import trends
from tests.comparing import assert_rows_equal
from tests.samples import DAY1, make_daily_rollup, table


def day(day_number: int) -> dt.date:
    return DAY1 + dt.timedelta(days=day_number - 1)


def test_rolling_share_window_uses_calendar_days(spark):
    daily_df = make_daily_rollup(
        spark, {"A": [1, None, 2, 4], "B": [None, 3], "C": [None] * 9 + [0]}
    )
    assert_rows_equal(
        trends.compute_rolling_share(daily_df, [3]).drop("chain_id"),
        [
            (day(1), "A", 1, 100.0),
            (day(2), "B", 3, 75.0),
            (day(3), "A", 3, 50.0),
            (day(4), "A", 6, 200 / 3),
            (day(10), "C", 0, None),
        ],
    )


def test_weekly_rank_changes_compare_only_consecutive_weeks(spark):
    inactive_days = [None] * 6
    daily_df = make_daily_rollup(
        spark,
        {
            "A": [5, *inactive_days, None, *inactive_days, 9],
            "B": [5, *inactive_days, 1, *inactive_days, 2],
        },
    )
    assert_rows_equal(
        trends.compute_weekly_rank_changes(daily_df, top=1).drop("chain_id"),
        [
            (day(1), "A", 5, 1, None, None, None, True),
            (day(1), "B", 5, 2, None, None, None, False),
            (day(8), "B", 1, 1, 5, 2, 1, True),
            (day(15), "A", 9, 1, None, None, None, True),
            (day(15), "B", 2, 2, 1, 1, -1, False),
        ],
    )


@pytest.mark.parametrize(
    ("usage", "expected"),
    [
        ([7, 0], (1, 10000.0, 100.0, 1)),
        ([1] * 10, (10, 1000.0, 30.0, 9)),
        ([90, 5, 5], (3, 8150.0, 100.0, 1)),
        ([40, 20, 20, 5, 5, 5, 5], (7, 2500.0, 80.0, 5)),
    ],
)
def test_concentration_with_ties(spark, usage, expected):
    daily_df = make_daily_rollup(
        spark, {f"venue {i}": [count] for i, count in enumerate(usage)}
    )
    assert_rows_equal(
        trends.compute_venue_concentration(daily_df), [("bsc", DAY1, *expected)]
    )


def test_outage_does_not_break_activity_streaks(spark):
    daily_df = make_daily_rollup(
        spark,
        {
            "always": [1, 1, None, 1, 1, 1, 1, 1],
            "fitful": [None, 1, None, 0, None, None, 1],
        },
    )
    assert_rows_equal(
        trends.summarize_venue_lifecycle(daily_df),
        [
            ("bsc", "always", day(1), day(8), 7, 7, 0, 0),
            ("bsc", "fitful", day(2), day(7), 3, 2, 2, 1),
        ],
    )


def test_usage_pivot_includes_only_requested_chains(spark):
    totals_df = table(
        spark,
        "stored_totals",
        [("eth", "A", 4, 0, 0), ("bsc", "A", 4, 0, 0), ("other", "B", 9, 0, 0)],
    )
    assert_rows_equal(
        trends.cross_chain_venue_matrix(totals_df, ["eth", "sol", "bsc"]),
        [("A", 4, 0, 4, 8, 2, "bsc")],
    )


def test_spike_detection_requires_seven_loaded_days_and_treats_missing_rows_as_zero(
    spark,
):
    usage_by_venue = {
        "steady": [9, 9, 9, 10, 11, 11, 900, 51, 55],
        "sparse": [None, None, None, None, 30, 30, 30, 20, 19],
    }
    rows = [
        ("bsc", day(2 * i), 5, venue, count, 0, 0)
        for venue, counts in usage_by_venue.items()
        for i, count in enumerate(counts, 1)
        if count is not None
    ]
    assert_rows_equal(
        trends.detect_hourly_usage_spikes(table(spark, "stored_hourly", rows)),
        [("bsc", day(16), 5, "steady", 51, 10), ("bsc", day(16), 5, "sparse", 20, 0)],
    )
