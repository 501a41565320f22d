"""Tests for the models on held-out data and on small cases with known results."""

import datetime as dt
import random

import numpy as np
import pytest

from routelens.models import forecast, lead_venue, venue_profiles
from routelens.models.unusual_traffic import score_traffic
from routelens.operators.legs import SwapFilter
from routelens.queries import estimates
from routelens.queries.catalog import load_sql_definition
from tests.comparing import (
    assert_rows_equal,
    assert_tables_equal,
    to_sorted_rows,
    run_sql,
)
from tests.samples import (
    DAY1,
    DAY2,
    Swap,
    parse_timestamp,
    make_daily_rollup,
    swaps,
    table,
    make_linear_request,
)

DAY28 = DAY1 + dt.timedelta(days=27)


def test_forecast_beats_baseline_on_held_out_week(spark, dataset):
    forecast_df = estimates.venue_usage_forecast(spark, dataset)
    assert_tables_equal(
        forecast_df.drop("forecast"),
        run_sql(load_sql_definition("forecast_baselines"), dataset),
    )
    error = forecast.compute_held_out_error(forecast_df)
    assert error.model < 0.8 * error.baseline
    assert forecast_df.where(
        "forecast IS NULL OR isnan(forecast) OR forecast < 0"
    ).isEmpty()


def test_forecast_learns_weekly_seasonality_and_inactive_venues_without_leakage(spark):
    history = {"office": ([1000] * 5 + [200] * 2) * 4, "retired": [500] * 10}
    forecast_df = forecast.forecast_usage(make_daily_rollup(spark, history), DAY28)
    assert [row[-1] for row in to_sorted_rows(forecast_df)] == pytest.approx(
        [1000] * 5 + [200] * 2 + [0] * 7, abs=5
    )
    daily_with_future_df = make_daily_rollup(
        spark,
        {**history, "office": history["office"] + [9] * 7, "new": [None] * 28 + [7]},
    )
    assert_tables_equal(
        forecast.forecast_usage(daily_with_future_df, DAY28).drop("actual"),
        forecast_df.drop("actual"),
    )


@pytest.mark.parametrize("usage", [0, 4])
def test_forecast_from_single_day(spark, usage):
    forecast_df = forecast.forecast_usage(
        make_daily_rollup(spark, {"A": [usage]}), DAY1
    )
    assert_rows_equal(
        forecast_df.select("baseline", "forecast"), [(float(usage), float(usage))] * 7
    )


def test_lead_venue_model_beats_baseline_on_held_out_days(spark, dataset):
    result_df = estimates.lead_venue_classifier(spark, dataset)
    assert_tables_equal(
        result_df.drop("predicted_dex", "hits"),
        run_sql(load_sql_definition("lead_venue_baselines"), dataset),
    )
    hits, baseline_hits = result_df.selectExpr(
        "sum(hits)", "sum(baseline_hits)"
    ).first()
    assert hits > 1.5 * baseline_hits


def test_lead_venue_falls_back_from_pair_to_token_to_chain(spark):
    training_swaps = [
        *[Swap(request=make_linear_request("A", "Z"))] * 5,
        *[Swap(input_token="T3", output_token="T4", request=make_linear_request("B"))]
        * 3,
    ]
    held_out_swaps = [
        Swap(date=DAY2),
        Swap(
            date=DAY2,
            input_token="T3",
            output_token="new",
            request=make_linear_request("B"),
        ),
        Swap(
            date=DAY2,
            input_token="new",
            output_token="newer",
            request=make_linear_request("C"),
        ),
        Swap("eth", DAY2),
        Swap(date=DAY2, input_token=None),
    ]
    assert_rows_equal(
        lead_venue.evaluate_lead_venues(
            swaps(spark, training_swaps + held_out_swaps), DAY1
        ),
        [
            ("bsc", "T1", "T2", "A", 1, 1, 1),
            ("bsc", "T3", "new", "B", 1, 1, 0),
            ("bsc", "new", "newer", "A", 1, 0, 0),
            ("eth", "T1", "T2", None, 1, 0, 0),
        ],
    )


def test_clusters_are_compact_and_centroids_are_written(spark, dataset, tmp_path):
    result = to_sorted_rows(
        estimates.venue_profile_clusters(spark, dataset, f"{tmp_path}/means")
    )
    usage_pdf = run_sql("FROM stored_hourly", dataset).to_pandas()
    usage_pdf = usage_pdf.pivot_table(
        "usage_count", ["chain_id", "dex_name"], "hour", "sum", 0
    )
    usage_pdf = usage_pdf[usage_pdf.sum(axis=1) >= 50]
    assert [row[:4] for row in result] == [
        (*venue, counts.sum(), counts.idxmax())
        for venue, counts in usage_pdf.iterrows()
    ]

    profiles = usage_pdf.div(usage_pdf.sum(axis=1), axis=0).to_numpy()
    labels = np.array([row[4] for row in result])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), labels]
    assert [row[5] for row in result] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(assigned_distances**2) < 0.8 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
    assert np.allclose(
        [row[2] for row in to_sorted_rows(spark.read.parquet(f"{tmp_path}/means"))],
        centroids,
    )


@pytest.mark.parametrize("venues", [0, 1, 3])
def test_fewer_distinct_profiles_than_clusters(spark, venues):
    rows = [
        ("bsc", DAY1, hour, f"venue {i}", 30, 0, 0)
        for i in range(venues)
        for hour in (9, 4, 24)
    ]
    clustering = venue_profiles.cluster_profiles(
        venue_profiles.build_venue_profiles(table(spark, "stored_hourly", rows))
    )
    assert_rows_equal(
        clustering.venues, [("bsc", f"venue {i}", 60, 4, 0, 0.0) for i in range(venues)]
    )


def test_flags_injected_test_traffic_but_not_normal_traffic(spark):
    rng = random.Random(4)
    tokens = [f"T{i}" for i in range(1, 30)]

    def make_swap(order_id, **overrides):
        input_token, output_token = rng.sample(tokens, 2)
        return Swap(
            order_id=order_id, input_token=input_token, output_token=output_token
        )._replace(**overrides)

    # Synthetic traffic: normal trades with some retries, then a bot and three kinds of test token.
    rows = [make_swap(f"order {i}") for i in range(1500)]
    rows += [
        *rows[:150],
        make_swap(None),
        make_swap("", input_token=None),
        *(make_swap("bot") for _ in range(700)),
    ]
    rows += [
        make_swap(f"loop {i}", input_token="loop", output_token="loop")
        for i in range(20)
    ]
    rows += [make_swap(f"faucet {i}", input_token="faucet") for i in range(30)]
    rows += [make_swap(f"sale {i}", input_token="dead", request="{}") for i in range(6)]
    rows += [
        make_swap(f"purchase {i}", output_token="dead", request="{}") for i in range(6)
    ]
    scores_df = score_traffic(swaps(spark, rows), SwapFilter(["bsc"], ["dead"]))
    assert_rows_equal(
        scores_df.where("is_candidate").select(
            "subject_type", "subject", "signal", "already_excluded"
        ),
        [
            ("order", "bot", "trades_many_pairs", False),
            ("token", "loop", "swaps_with_itself", False),
            ("token", "faucet", "trades_one_way", False),
            ("token", "dead", "has_no_route", True),
        ],
    )


def test_flags_periodic_traffic_but_not_launches_or_high_volume_or_bot_traded_tokens(
    spark,
):
    rng, rows = random.Random(5), []

    def add_swaps(token, offsets, buy_probability=0.5, order_id=None):
        for offset in offsets:
            input_token, output_token = (
                ("main", token) if rng.random() < buy_probability else (token, "main")
            )
            block_time = parse_timestamp("00:00:00") + dt.timedelta(seconds=int(offset))
            rows.append(
                Swap(
                    "bsc",
                    DAY1,
                    0,
                    order_id or f"order {len(rows)}",
                    input_token,
                    output_token,
                    make_linear_request("A"),
                    str(block_time),
                )
            )

    def random_offsets(count, span_seconds=10 * 86_400):
        return [rng.uniform(0, span_seconds) for _ in range(count)]

    def periodic_offsets(period):
        return [
            period * (tick + rng.gauss(0, 0.03)) for tick in range(1, 50) if tick % 12
        ]

    # Synthetic traffic. The timers have jitter and skip ticks, and the slow one crosses a week boundary.
    for i in range(40):
        add_swaps(f"T{i}", random_offsets(30))
    add_swaps("launch", random_offsets(400, span_seconds=3_600), buy_probability=0.8)
    add_swaps("every block", range(0, 6_000, 12))
    add_swaps("fast timer", periodic_offsets(120))
    add_swaps("slow timer", periodic_offsets(14_400))
    add_swaps("T0", periodic_offsets(600) * 2, buy_probability=1, order_id="bot")
    rows += [
        *rows[:150],
        rows[0]._replace(block_time=None),
        rows[0]._replace(block_time="soon", order_id=None),
    ]
    candidates_df = score_traffic(swaps(spark, rows), SwapFilter(["bsc"])).where(
        "is_candidate"
    )
    assert_rows_equal(
        candidates_df.select("subject", "signal"),
        [
            ("fast timer", "runs_on_a_timer"),
            ("slow timer", "runs_on_a_timer"),
            ("bot", "repeats_often"),
        ],
    )


def test_new_listing_screen_flags_minority_of_tokens_with_expected_signals(
    spark, dataset
):
    tokens_df = estimates.new_listing_screen(spark, dataset).where(
        "subject_type = 'token'"
    )
    signals = [
        signal
        for (signal,) in to_sorted_rows(
            tokens_df.where("is_candidate").select("signal")
        )
    ]
    assert set(signals) == {"swaps_with_itself", "trades_one_way", "runs_on_a_timer"}
    assert len(signals) < 0.25 * tokens_df.count()


def test_most_frequent_order_ranks_first_and_candidates_are_rare(spark, dataset):
    scores_df = estimates.unusual_traffic_scores(spark, dataset)
    [(most_frequent_order_id,)] = to_sorted_rows(
        run_sql("SELECT mode(order_id) FROM swaps", dataset)
    )
    top_row = scores_df.orderBy("score", ascending=False).first()
    assert (top_row["subject"], top_row["is_candidate"]) == (
        most_frequent_order_id,
        True,
    )
    assert scores_df.where("is_candidate").count() < 0.01 * scores_df.count()
