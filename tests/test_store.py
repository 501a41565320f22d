from decimal import Decimal

import pytest

from routelens.days import ChainDay
from routelens.store import (
    DAILY,
    HOURLY,
    ROLLUPS,
    TABLES,
    TOTALS,
    ConstraintError,
    Store,
)
from routelens.store.catalog import register_tables, unregister_tables
from tests.comparing import assert_rows_equal
from tests.samples import DAY1, DAY2, parse_timestamp, table


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store").create()


def test_new_tables_are_empty_with_expected_schema(store):
    for table_def in TABLES:
        assert store.read(table_def).dtypes == list(table_def.columns.items())
    assert_rows_equal(
        store.row_counts(), [(table_def.name, True, 0) for table_def in TABLES]
    )


def test_health_check_reports_missing_tables_without_creating_them(spark, tmp_path):
    missing_store = Store(spark, tmp_path / "absent")
    assert_rows_equal(
        missing_store.row_counts(),
        [(table_def.name, False, None) for table_def in TABLES],
    )
    assert not (tmp_path / "absent").exists()
    partial_store = Store(spark, tmp_path / "partial").create(ROLLUPS)
    assert_rows_equal(
        partial_store.row_counts().filter("NOT present"), [("log", False, None)]
    )


def test_reinitializing_store_preserves_existing_data(spark, store):
    rows = [
        ("bsc", DAY1, "A", 1, 0, 1, parse_timestamp("09:00")),
        ("bsc", DAY1, "B", 2, 0, 1, None),
    ]
    store.import_history({DAILY: table(spark, "stored_daily", rows)})
    store.create().import_history(
        {DAILY: table(spark, "stored_daily", [("bsc", DAY1, "C", 9, 9, 9)])}
    )
    assert_rows_equal(
        store.read(DAILY).select("dex_name", "percentage", "created_at"),
        [
            ("A", Decimal("33.33"), parse_timestamp("09:00")),
            ("B", Decimal("66.67"), None),
        ],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [("bsc", DAY1, None, 1, 1, 1)],
        [(None, DAY1, "A", 1, 1, 1)],
        [("bsc", DAY1, "A", 1, None, 1)],
        [("bsc", DAY1, "A", 1, 1, 1), ("bsc", DAY1, "A", 2, 2, 2)],
    ],
)
def test_constraint_violation_aborts_writes_to_all_tables(spark, store, rows):
    valid_df = table(spark, "stored_totals", [("bsc", "A", 1, 1, 1)])
    history = {TOTALS: valid_df, DAILY: table(spark, "stored_daily", rows)}
    with pytest.raises(ConstraintError):
        store.import_history(history)
    assert store.row_counts().filter("row_count > 0").isEmpty()


def test_write_overwrites_chain_day_partitions_and_sets_created_at(spark, store):
    existing_keys = [
        ("bsc", DAY1, 0, "A"),
        ("bsc", DAY1, 5, "B"),
        ("bsc", DAY2, 0, "A"),
        ("eth", DAY1, 0, "A"),
    ]
    store.import_history(
        {
            HOURLY: table(
                spark, "stored_hourly", [(*key, 1, 1, 1) for key in existing_keys]
            )
        }
    )
    store.write(
        {
            HOURLY: table(
                spark, "stored_hourly", [("bsc", DAY1, 1, "C", 2, 2, 2)]
            ).drop("created_at")
        }
    )
    store.write({HOURLY: table(spark, "stored_hourly", [])})
    assert_rows_equal(
        store.read(HOURLY).selectExpr(*HOURLY.key, "created_at IS NOT NULL"),
        [
            ("bsc", DAY1, 1, "C", True),
            ("bsc", DAY2, 0, "A", False),
            ("eth", DAY1, 0, "A", False),
        ],
    )


def test_views_reflect_subsequent_writes(spark, store):
    store.register_views()
    store.import_history(
        {DAILY: table(spark, "stored_daily", [("bsc", DAY1, "A", 4, 0, 1)])}
    )
    assert_rows_equal(
        spark.sql(
            "SELECT dex_name, usage_count FROM dex_usage_daily WHERE chain_id = 'bsc'"
        ),
        [("A", 4)],
    )
    assert spark.table("etl_run_log").isEmpty()


def test_rebuild_drops_totals_without_daily_rows(spark, store):
    daily_df = table(
        spark,
        "stored_daily",
        [("bsc", DAY1, "A", 1, 10, 1), ("bsc", DAY2, "A", 2, 20, 1)],
    )
    drifted_totals_df = table(
        spark,
        "stored_totals",
        [("bsc", "A", 9, 9, 9, DAY2), ("bsc", "B", 1, 1, 1), ("eth", "A", 1, 1, 1)],
    )
    store.import_history({DAILY: daily_df, TOTALS: drifted_totals_df})
    store.rebuild_totals()
    assert_rows_equal(
        store.read(TOTALS).drop("last_updated"),
        [("bsc", "A", 3, 30, 2, Decimal(100), DAY1)],
    )


def test_failed_rebuild_preserves_totals_and_opening_balance(spark, store, monkeypatch):
    def raise_os_error(*_args):
        raise OSError("made up for the test")

    daily_df = table(spark, "stored_daily", [("bsc", DAY1, "A", 1, 1, 1)])
    store.import_history(
        {
            DAILY: daily_df,
            TOTALS: table(spark, "stored_totals", [("bsc", "A", 9, 9, 9)]),
        }
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("routelens.store.store.replace_partitions", raise_os_error)
        store.rebuild_totals()
    assert_rows_equal(store.read(TOTALS).select("usage_count"), [(9,)])
    store.refresh_totals([ChainDay(DAY1, "bsc")])
    assert_rows_equal(store.read(TOTALS).select("usage_count"), [(10,)])


def test_registered_tables_and_subsequent_writes_are_visible_to_new_sessions(
    spark, store
):
    for _ in range(2):
        register_tables(spark, store.folder.path, "usage")
    assert spark.newSession().table("usage.dex_usage_daily").isEmpty()
    store.write({DAILY: table(spark, "stored_daily", [("007", DAY1, "A", 4, 0, 1)])})
    assert_rows_equal(
        spark.newSession().sql("SELECT chain_id, date FROM usage.dex_usage_daily"),
        [("007", DAY1)],
    )
    unregister_tables(spark, "usage")
    assert not spark.catalog.tableExists("usage.etl_run_log")
    assert store.read(DAILY).count() == 1
