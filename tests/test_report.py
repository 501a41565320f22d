import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from routelens.jobs.deploy import deploy
from routelens.jobs.load import Loader
from routelens.jobs.report import DateViews, EmptyStoreError, Report
from routelens.operators import dashboard
from routelens.sources.swap_tree import ParquetTree
from routelens.store import DAILY, HOURLY, Store
from tests.comparing import assert_rows_equal
from tests.samples import (
    DAY1,
    DAY2,
    DAY3,
    EXCLUDED,
    WORKED_EXAMPLE,
    make_daily_rollup,
    swaps,
    table,
)


@pytest.fixture
def loader(spark, tmp_path):
    source = ParquetTree(spark, tmp_path / "source")
    source.append(swaps(spark, WORKED_EXAMPLE))
    return Loader(source, Store(spark, tmp_path / "store"), ["bsc", "eth"], EXCLUDED)


def test_publish_replaces_previous_report_without_modifying_store(
    spark, loader, tmp_path
):
    report = Report(spark, tmp_path / "report")
    assert deploy(loader, report, DAY3).report_error is None
    overall_df = report.headlines().filter("selection = 'all'")
    assert_rows_equal(
        overall_df, [("bsc", "all", 8, 5, 3, "A", 5), ("eth", "all", 1, 1, 1, "A", 1)]
    )

    (tmp_path / "report/index.html").write_text("a front end's own file")
    store_files = set(tmp_path.glob("store/**/*"))
    report.publish(loader.store, ["bsc", "sol"])
    expected_counts = {
        "kpi": 3,
        "daily": 6,
        "daily_percent": 6,
        "hourly": 9,
        "distribution": 3,
        "top": 3,
    }
    assert_rows_equal(report.points().groupBy("panel").count(), expected_counts.items())
    manifest = json.loads((tmp_path / "report/manifest.json").read_text())
    assert manifest["generated_at"] and manifest["records"] == {
        "hourly": 6,
        "daily": 4,
        "totals": 3,
    }
    files = tmp_path.glob(f"report/{manifest['edition']}/records/totals/*.json")
    totals = [json.loads(line) for path in files for line in path.open()]
    assert [(record["dex_name"], record["percentage"]) for record in totals] == [
        ("A", 62.5),
        ("B", 25),
        ("C", 12.5),
    ]
    assert set(tmp_path.glob("store/**/*")) == store_files
    assert (tmp_path / "report/index.html").exists()


def test_failed_publish_preserves_previous_report(spark, loader, tmp_path, monkeypatch):
    def raise_os_error(*_args):
        raise OSError("made up for the test")

    report = Report(spark, tmp_path / "report")
    loader.store.create()
    loader.backfill(DAY1, DAY2)
    report.publish(loader.store, ["bsc"], DAY2)
    manifest = report.manifest()
    points = report.points().collect()
    expected_metrics = {"total_usage": 1, "unique_orders": 1, "active_dexes": 1, "A": 1}
    assert {
        row["label"]: row["value"] for row in points if row["panel"] in ("kpi", "daily")
    } == expected_metrics

    monkeypatch.setattr("routelens.jobs.report.write_json_records", raise_os_error)
    with pytest.raises(OSError):
        report.publish(loader.store, ["eth"])
    assert report.manifest() == manifest
    assert_rows_equal(report.points(), points)


def test_zero_filled_rows_are_distributed_across_partitions(spark):
    daily_df = make_daily_rollup(
        spark, {f"venue {i}": [None] * i + [1] for i in range(40)}
    )
    partition_ids = (
        dashboard.daily_series(daily_df)
        .filter("usage_count = 0")
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 40 * 39 and len(set(partition_ids)) == 8


def test_partition_count_scales_with_grid_size(spark, monkeypatch):
    monkeypatch.setattr("routelens.plans.sizing.ROWS_PER_TASK", 200)
    rows = [("bsc", DAY1, i % 24, f"venue {i}", 1, 0, 0) for i in range(200)]
    series_df = dashboard.hourly_series_by_date(table(spark, "stored_hourly", rows))
    partition_ids = series_df.selectExpr("spark_partition_id()").collect()
    assert len(partition_ids) == 200 * 24 and len(set(partition_ids)) >= 20


def test_large_view_write_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("routelens.plans.sizing.ROWS_PER_TASK", 2_000)
    rows = [("bsc", DAY1, i % 24, f"venue {i}", 1, 0, 0) for i in range(1_500)]
    store = Store(spark, tmp_path / "store").create()
    views = DateViews(spark, tmp_path / "report")
    store.write(
        {
            HOURLY: table(spark, "stored_hourly", rows),
            DAILY: make_daily_rollup(spark, {"A": [1]}),
        }
    )
    views.publish(store, ["bsc"])
    points_by_task = Counter()
    for path in tmp_path.glob("report/**/*.parquet"):
        points_by_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert max(points_by_task.values()) <= 3_000
    assert_rows_equal(
        views.points().filter("panel = 'hourly'").selectExpr("count(*)", "sum(value)"),
        [(36_000, 1_500.0)],
    )


def test_publish_raises_on_missing_or_empty_store(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    report = Report(spark, tmp_path / "report")
    with pytest.raises(FileNotFoundError):
        report.publish(store, ["bsc"])
    with pytest.raises(EmptyStoreError):
        report.publish(store.create(), ["bsc"])
    assert not (tmp_path / "report").exists()


def test_failed_report_does_not_roll_back_load(spark, loader, tmp_path):
    (tmp_path / "report").write_text("a file where the folder should be")
    assert (
        deploy(loader, Report(spark, tmp_path / "report"), DAY3).report_error
        is not None
    )
    assert loader.store.initialized and loader.store.read(DAILY).count() == 5


def test_series_zero_fills_only_selected_buckets_and_venues(spark):
    keys = [
        ("bsc", DAY1, 1, "A"),
        ("bsc", DAY1, 13, "B"),
        ("bsc", DAY2, 0, "C"),
        ("eth", DAY1, 2, "D"),
    ]
    hourly_df = table(spark, "stored_hourly", [(*key, 5, 0, 0) for key in keys])
    assert dashboard.hourly_series(hourly_df).count() == 10
    assert_rows_equal(
        dashboard.hourly_series(hourly_df, DAY1),
        [
            ("bsc", "2024-01-01 01:00", "A", 5),
            ("bsc", "2024-01-01 01:00", "B", 0),
            ("bsc", "2024-01-01 13:00", "A", 0),
            ("bsc", "2024-01-01 13:00", "B", 5),
            ("eth", "2024-01-01 02:00", "D", 5),
        ],
    )


def test_daily_shares_are_null_for_day_without_usage(spark):
    series_df = dashboard.daily_share_series(
        make_daily_rollup(spark, {"A": [3, None, 0], "B": [1]})
    )
    assert_rows_equal(
        series_df.drop("chain_id"),
        [(DAY1, "A", 75.0), (DAY1, "B", 25.0), (DAY3, "A", None), (DAY3, "B", None)],
    )


def test_top_venues_breaks_ties_by_lowest_code_point(spark):
    totals_df = table(
        spark,
        "stored_totals",
        [("bsc", name, 1234567, 0, 0) for name in ("🪶", "a", "Ａ", "Z")],
    )
    expected = [
        ("bsc", rank, name, 1234567, "BSC", "1,234,567")
        for rank, name in enumerate(["Z", "a", "Ａ"], 1)
    ]
    assert_rows_equal(dashboard.top_venues(totals_df, limit=3), expected)


@pytest.mark.parametrize(
    ("date", "buckets"),
    [
        (DAY2, ["2024-01-02", "all"]),
        (None, ["2024-01-01 07:00", "2024-01-01", "2024-01-02", "all"]),
    ],
)
def test_dashboard_slice_applies_optional_date_filter(spark, date, buckets):
    hourly_df = table(
        spark,
        "stored_hourly",
        [("bsc", DAY1, 7, "A", 1, 1, 1), ("eth", DAY2, 7, "A", 1, 1, 1)],
    )
    totals_df = table(spark, "stored_totals", [("bsc", "A", 2, 0, 0)])
    slice_df = dashboard.dashboard_slice(
        hourly_df, make_daily_rollup(spark, {"A": [1, 1]}), totals_df, "bsc", date
    )
    assert_rows_equal(slice_df.select("bucket"), [(bucket,) for bucket in buckets])
