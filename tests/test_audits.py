"""The audits on small inputs. The bad requests and paths here are made up for the tests."""

from routelens.days import ChainDay, build_chain_days
from routelens.jobs.preflight import check_source
from routelens.jobs.quarantine import Quarantine
from routelens.operators import source_audits, store_audits, swap_audits
from routelens.operators.legs import SwapFilter, swap_legs
from routelens.operators.rollups import aggregate_hourly_and_daily_usage
from routelens.operators.totals import canonicalize_totals
from tests.comparing import assert_rows_equal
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


def test_funnel_assigns_each_swap_its_first_matching_outcome(spark):
    multi_failure_swaps = [
        Swap(input_token=None, output_token="T0"),
        Swap(input_token="T0", request=None),
    ]
    swaps_df = swaps(spark, WORKED_EXAMPLE + multi_failure_swaps)
    funnel_df = swap_audits.build_swap_filter_funnel(
        swaps_df, SwapFilter(["bsc"], EXCLUDED)
    )
    dropped_counts = {
        "unconfigured_chain": 1,
        "no_request": 2,
        "excluded_token": 2,
        "null_token": 1,
        "no_legs": 1,
    }
    assert_rows_equal(
        funnel_df.groupBy("outcome").sum("swap_count"),
        [*dropped_counts.items(), ("routed", 5)],
    )
    assert (
        swap_audits.build_swap_filter_funnel(swaps_df, SwapFilter(["bsc"]))
        .filter("outcome LIKE '%token'")
        .isEmpty()
    )


def test_quarantine_counts_per_chain_day_and_is_idempotent(spark, tmp_path):
    quarantine = Quarantine(spark, tmp_path)
    swaps_df = swaps(
        spark,
        [
            Swap(),
            Swap(request=None),
            *[Swap(request="{")] * 2,
            Swap(date=DAY2, request="[]"),
        ],
    )
    quarantine.screen(swaps_df)
    assert quarantine.screen(swaps_df) == {
        ChainDay(DAY1, "bsc"): 2,
        ChainDay(DAY2, "bsc"): 1,
    }
    assert_rows_equal(
        quarantine.read().select("request", "reason"),
        [*[("{", "invalid_json")] * 2, ("[]", "wrong_shape")],
    )


def test_revalidating_repaired_day_clears_its_quarantined_rows(spark, tmp_path):
    quarantine = Quarantine(spark, tmp_path)
    quarantine.screen(
        swaps(
            spark,
            [Swap(request="{"), Swap("", request="{"), Swap("", DAY2, request="{")],
        )
    )
    assert quarantine.screen(swaps(spark, [Swap(), Swap("")])) == {}
    assert_rows_equal(quarantine.read().select("chain_id", "date"), [("", DAY2)])


def test_exclusion_impact_distinguishes_exact_and_near_matches(spark):
    token_pairs = [
        ("Té", "Té"),
        ("Té", " té "),
        ("té", None),
        (None, "TÉ"),
        ("Té", "U"),
    ]
    swaps_df = swaps(
        spark,
        [
            Swap(input_token=token_in, output_token=token_out)
            for token_in, token_out in token_pairs
        ],
    )
    assert_rows_equal(
        swap_audits.measure_exclusion_impact(
            swaps_df, ["Té", "Té", "té", "U", "unused"]
        ),
        [("Té", 3, 1, 1), ("té", 1, 1, 3), ("U", 1, 1, 0), ("unused", 0, 0, 0)],
    )


def test_weight_split_audit_classifies_hops(spark):
    hops = [
        [("A", 60), ("B", 39.5)],
        [("A", 99)],
        [("A", 2**31 - 1)] * 2,
        [("A", 100), ("B", None)],
        [(None, 100)],
        [],
    ]
    audit_df = swap_audits.weight_split_audit(
        swaps(spark, [Swap(request=make_request(hops))] * 2)
    )
    assert_rows_equal(audit_df, [("bsc", DAY1, 8, 2, 2, 2, 2)])


def test_schema_drift_reports_every_json_type(spark):
    requests = [
        '{"a":"1","A":-1.5,"a.b":null,"swapInfo":{"":true,"x":[],"y":{}}}',
        '{"a":"null","swapInfo":[{"z":1}]}',
    ]
    rows = [
        Swap(date=day, request=request)
        for day, request in zip((DAY1, DAY3), requests, strict=True)
    ]
    drift_df = swap_audits.request_schema_drift(
        swaps(spark, [*rows, Swap(request='[{"q":1}]'), Swap(request='{"q":1}x')])
    )
    assert_rows_equal(
        drift_df.drop("chain_id"),
        [
            ("request", "a", "string", 2, DAY1, DAY3),
            ("request", "A", "number", 1, DAY1, DAY1),
            ("request", "a.b", "null", 1, DAY1, DAY1),
            ("request", "swapInfo", "object", 1, DAY1, DAY1),
            ("request", "swapInfo", "array", 1, DAY3, DAY3),
            ("swapInfo", "", "boolean", 1, DAY1, DAY1),
            ("swapInfo", "x", "array", 1, DAY1, DAY1),
            ("swapInfo", "y", "object", 1, DAY1, DAY1),
        ],
    )


def test_availability_counts_only_data_files_and_warns_about_empty_days(spark, caplog):
    data_files = ["hour=5/a.parquet", "hour=05/b.parquet", "hour=23/c.parquet"]
    ignored_files = [
        "d.parquet",
        "hour=123/e.parquet",
        "hour=1/f.parquet.tmp",
        "hour=1/x/g.parquet",
        "hour=1/h.PARQUET",
    ]
    paths = [f"chain=bsc/date=2024-01-01/{name}" for name in data_files + ignored_files]
    paths.append("chain=bsc/date=2024-02-31/hour=1/i.parquet")
    files_df = table(
        spark,
        "source_files",
        [(file_id, path, 10) for file_id, path in enumerate(paths)],
    )
    assert_rows_equal(
        check_source(files_df, build_chain_days(["bsc"], [DAY1, DAY2])),
        [("bsc", DAY1, 3, 30, 2, False), ("bsc", DAY2, 0, 0, 0, True)],
    )
    assert [record.getMessage() for record in caplog.records] == [
        "Chain bsc has no source files for 2024-01-02"
    ]


def test_reload_plan_uses_last_successful_load(spark):
    chains = ["current", "late", "empty", "failed"]
    paths = [f"chain={chain}/date={DAY1}/hour=0/a.parquet" for chain in chains]
    files = [
        (file_id, path, 1, parse_timestamp("09:00"))
        for file_id, path in enumerate(paths)
    ]
    run_log = [
        (1, "current", DAY1, parse_timestamp("09:00"), None, "success", 5),
        (2, "current", DAY1, parse_timestamp("08:00"), None, "failed", 0),
        (3, "late", DAY1, parse_timestamp("10:00"), None, "success", 5),
        (4, "late", DAY1, parse_timestamp("08:00"), None, "success", 5),
        (5, "empty", DAY1, parse_timestamp("10:00"), None, "success", 5),
        (6, "empty", DAY1, parse_timestamp("10:00"), None, "success", None),
        (7, "failed", DAY1, parse_timestamp("10:00"), None, "failed", 0),
    ]
    plan_df = source_audits.reload_plan(
        table(spark, "source_files", files),
        table(spark, "run_log", run_log),
        chains,
        DAY2,
    )
    assert_rows_equal(
        plan_df.drop("date"),
        [
            ("late", "late_files", 1, 1, 4),
            ("empty", "empty_load", 1, 0, 6),
            ("failed", "never_loaded", 1, 1, None),
        ],
    )


def test_hour_gaps_span_midnight_and_extend_to_range_bounds(spark):
    swaps_df = swaps(
        spark,
        [
            Swap(hour=2),
            Swap(hour=3),
            Swap(hour=24),
            Swap(date=DAY2, hour=22),
            Swap(date=DAY3),
        ],
    )
    assert_rows_equal(
        source_audits.source_hour_gaps(swaps_df, ["bsc", "eth", "eth"], DAY1, DAY2),
        [
            ("bsc", parse_timestamp("00:00"), parse_timestamp("02:00"), 2),
            ("bsc", parse_timestamp("04:00"), parse_timestamp("2024-01-02 22:00"), 42),
            (
                "bsc",
                parse_timestamp("2024-01-02 23:00"),
                parse_timestamp("2024-01-03 00:00"),
                1,
            ),
            ("eth", parse_timestamp("00:00"), parse_timestamp("2024-01-03 00:00"), 48),
        ],
    )


def test_counts_late_and_mispartitioned_swaps(spark):
    at_cutoff = parse_timestamp("2024-01-02 09:00")
    after_cutoff = parse_timestamp("2024-01-02 09:00:00.001")
    files_df = table(
        spark, "source_files", [(1, "", 0, at_cutoff), (2, "", 0, after_cutoff)]
    )
    rows = [
        Swap(block_time="2024-01-01 00:59:59.999999"),
        Swap(block_time="2024-01-01 01:00:00", file_id=2),
        Swap(block_time="2023-12-31 23:59:59.5"),
        Swap(block_time="pending", file_id=3),
    ]
    assert_rows_equal(
        source_audits.late_swap_impact(swaps(spark, rows), files_df),
        [("bsc", DAY1, 4, 1, 1, 1, 2, 1)],
    )


def test_feed_records_match_one_to_one(spark):
    parquet_df = swaps(spark, [Swap(order_id=None)] * 3)
    feed_df = swaps(
        spark,
        [*[Swap(order_id=None, request=None)] * 2, Swap(order_id=""), Swap(date=DAY2)],
    )
    assert_rows_equal(
        source_audits.reconcile_feed(parquet_df, feed_df),
        [("bsc", DAY1, 2, 1, 1), ("bsc", DAY2, 0, 0, 1)],
    )


def test_reconciliation_reports_first_failed_check(spark):
    daily_measures = {
        "fine": (4, 20, 3),
        "usage": (5, 0, 0),
        "weight": (4, 21, 0),
        "few": (4, 20, 1),
        "many": (4, 20, 5),
    }
    hourly_rows = [
        ("bsc", DAY1, hour, venue, 2, 10, 2)
        for venue in [*daily_measures, "no day"]
        for hour in (0, 1)
    ]
    daily_rows = [
        ("bsc", DAY1, venue, *measures)
        for venue, measures in {**daily_measures, "no hours": (1, 1, 1)}.items()
    ]
    mismatches_df = store_audits.reconcile_hourly_and_daily(
        table(spark, "stored_hourly", hourly_rows),
        table(spark, "stored_daily", daily_rows),
    )
    expected = {
        "usage": "usage_differs",
        "weight": "weight_differs",
        "few": "orders_impossible",
        "many": "orders_impossible",
        "no day": "daily_missing",
        "no hours": "hourly_missing",
    }
    assert_rows_equal(mismatches_df.select("dex_name", "problem"), expected.items())


def test_coverage_handles_empty_table(spark):
    assert_rows_equal(
        store_audits.store_coverage(table(spark, "stored_daily", [])),
        [("all", "all", None, None, 0, 0, 0)],
    )


def test_name_variants_normalize_only_ascii_case_and_separators(spark):
    totals_df = table(
        spark,
        "stored_totals",
        [("bsc", name, 2, 0, 0) for name in ("a-é", "A _é", "AÉ", "a.é")],
    )
    assert_rows_equal(
        store_audits.find_venue_name_variants(totals_df),
        [("bsc", name, "aé", "A _é", 2, 4) for name in ("a-é", "A _é")],
    )


def test_canonical_totals_aggregate_name_variants(spark):
    rows = [
        ("bsc", "A b", 5, 50, 2, DAY2),
        ("bsc", "a_B", 1, 10, 1, DAY1),
        ("bsc", "C", 2, 0, 0),
    ]
    assert_rows_equal(
        canonicalize_totals(table(spark, "stored_totals", rows)),
        [("bsc", "A b", 2, 6, 60, 3, DAY1, 75.0), ("bsc", "C", 1, 2, 0, 0, None, 25.0)],
    )


def test_preview_distinguishes_added_changed_and_removed_rows(spark):
    usage = aggregate_hourly_and_daily_usage(
        swap_legs(swaps(spark, [Swap(request=make_linear_request("A", "B"))]))
    )
    hourly_df = table(
        spark, "stored_hourly", [("bsc", DAY1, hour, "A", 1, 100, 1) for hour in (0, 9)]
    )
    daily_df = table(
        spark, "stored_daily", [("bsc", day, "A", 2, 200, 1) for day in (DAY1, DAY2)]
    )
    assert_rows_equal(
        store_audits.preview_load(usage, hourly_df, daily_df),
        [("bsc", DAY1, 4, 2, 1, 1)],
    )


def test_completeness_curve_buckets_by_whole_hours_after_day_end(spark):
    arrival_times = [
        "2024-01-01 05:00",
        "2024-01-02 00:00",
        "2024-01-02 00:00:01",
        "2024-01-03 02:00",
    ]
    files_df = table(
        spark,
        "source_files",
        [
            (file_id, "", 0, parse_timestamp(time))
            for file_id, time in enumerate(arrival_times)
        ],
    )
    closed_day_swaps = [Swap(file_id=file_id) for file_id in range(5)]
    open_day_swaps = [Swap(date=DAY2, file_id=0)] * 9
    curve_df = source_audits.compute_completeness_curve(
        swaps(spark, closed_day_swaps + open_day_swaps),
        files_df,
        as_of=DAY1.replace(day=5),
    )
    assert_rows_equal(
        curve_df,
        [
            ("bsc", 0, 2, 40.0),
            ("bsc", 1, 1, 60.0),
            ("bsc", 26, 1, 80.0),
            ("bsc", None, 1, None),
        ],
    )
