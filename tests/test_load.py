"""The load jobs. The unreadable files and failures here are made up for the tests."""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkRuntimeError

from routelens.days import build_chain_days, days_before
from routelens.jobs.load import Loader
from routelens.operators.store_audits import get_load_status
from routelens.schemas import UPSTREAM_FIELDS
from routelens.sources.swap_tree import JsonTree, ParquetTree
from routelens.store import DAILY, HOURLY, LOG, TABLES, TOTALS, Store
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.samples import (
    DAY1,
    DAY2,
    DAY3,
    EXCLUDED,
    WORKED_EXAMPLE,
    Swap,
    parse_timestamp,
    swaps,
    table,
    make_linear_request,
)

# Expected totals for WORKED_EXAMPLE. Order o1 used venue A on both days, so it is counted twice.
EXPECTED_TWO_DAY_TOTALS = [
    ("bsc", "A", 5, 460, 2, DAY1),
    ("bsc", "B", 2, 140, 2, DAY1),
    ("bsc", "C", 1, 100, 1, DAY1),
    ("eth", "A", 1, 100, 1, DAY1),
]


@pytest.fixture
def loader(spark, tmp_path):
    source = ParquetTree(spark, tmp_path / "source")
    source.append(swaps(spark, WORKED_EXAMPLE))
    return Loader(
        source,
        Store(spark, tmp_path / "store").create(),
        ["eth", "bsc", "eth"],
        EXCLUDED,
    )


def totals(store):
    return store.read(TOTALS).drop("percentage", "last_updated")


def read_run_log(store):
    return store.read(LOG).select(
        "run_id", "chain_id", "run_date", "status", "records_processed"
    )


def test_daily_run_loads_only_yesterday(loader):
    assert loader.run_daily(as_of=DAY2).records_processed == 10
    assert_rows_equal(loader.store.read(DAILY).select("date").distinct(), [(DAY1,)])
    assert_rows_equal(
        read_run_log(loader.store),
        [(1, "bsc", DAY1, "success", 8), (2, "eth", DAY1, "success", 2)],
    )
    assert (
        loader.store.read(LOG)
        .filter("end_time > start_time AND created_at IS NOT NULL")
        .count()
        == 2
    )


def test_json_and_parquet_sources_produce_same_totals(spark, loader, tmp_path):
    lines = [
        json.dumps(dict(zip(UPSTREAM_FIELDS, swap[3:8], strict=True)))
        for swap in WORKED_EXAMPLE
    ]
    source = JsonTree(spark, tmp_path / "feed")
    source.append(
        table(
            spark,
            "swap_feed",
            [(0, *swap[:3], line) for swap, line in zip(WORKED_EXAMPLE, lines)],
        )
    )
    replace(loader, source=source).backfill(DAY1, DAY2)
    assert_rows_equal(totals(loader.store), EXPECTED_TWO_DAY_TOTALS)


def test_first_start_backfills_and_later_starts_load_one_day(loader):
    loader.start(DAY3, days=2)
    loader.start(DAY3, days=2)
    assert_rows_equal(totals(loader.store), EXPECTED_TWO_DAY_TOTALS)
    assert [row[1:] for row in to_sorted_rows(read_run_log(loader.store))] == [
        ("bsc", DAY1, "success", 8),
        ("eth", DAY1, "success", 2),
        *[("bsc", DAY2, "success", 2), ("eth", DAY2, "success", 0)] * 2,
    ]


def test_out_of_order_backfill_updates_first_seen(loader):
    loader.backfill(DAY2, DAY2)
    loader.backfill(DAY1, DAY1)
    assert_rows_equal(totals(loader.store), EXPECTED_TWO_DAY_TOTALS)


def test_rejects_invalid_arguments(spark, loader, tmp_path):
    with pytest.raises(ValueError, match="reversed"):
        loader.backfill(DAY2, DAY1)
    with pytest.raises(ValueError, match="mode"):
        loader.start(DAY2, mode="weekly")
    with pytest.raises(ValueError, match="configured"):
        loader.onboard("sol", DAY2)
    with pytest.raises(FileNotFoundError):
        replace(loader, store=Store(spark, tmp_path / "absent")).run_daily(DAY2)


def test_rerun_on_imported_totals_counts_only_latest_load(spark, loader):
    loader.store.import_history(
        {
            TOTALS: table(
                spark,
                "stored_totals",
                [("bsc", "A", 100, 1000, 10), ("sol", "A", 7, 7, 7, DAY1)],
            ),
            DAILY: table(
                spark,
                "stored_daily",
                [("bsc", day, "leftover", 50, 50, 50) for day in (DAY1, DAY2)],
            ),
            LOG: table(
                spark,
                "run_log",
                [(41, "bsc", DAY1, parse_timestamp("09:00"), None, "running")],
            ),
        }
    )
    loader.run_daily(DAY3)
    loader.source.append(
        swaps(spark, [Swap(date=DAY2, hour=23, request=make_linear_request("A", "N"))])
    )
    loader.run_daily(DAY3)
    assert_rows_equal(
        totals(loader.store),
        [
            ("bsc", "A", 102, 1200, 11, DAY2),
            ("bsc", "N", 1, 100, 1, DAY2),
            ("sol", "A", 7, 7, 7, DAY1),
        ],
    )
    assert [row[0] for row in to_sorted_rows(read_run_log(loader.store))] == [
        41,
        42,
        43,
        44,
        45,
    ]


def test_reloading_day_replaces_its_contribution_to_imported_totals(spark, loader):
    history = {
        TOTALS: table(spark, "stored_totals", [("bsc", "A", 100, 1000, 10, DAY1)]),
        DAILY: table(
            spark,
            "stored_daily",
            [("bsc", day, "A", 30, 300, 3) for day in (DAY1, DAY2)],
        ),
    }
    loader.store.import_history(history, counted_through=DAY1)
    assert {attempt.run_date for attempt in loader.start(DAY3).attempts} == {DAY2}
    assert_rows_equal(totals(loader.store), [("bsc", "A", 101, 1100, 11, DAY1)])
    loader.backfill(DAY1, DAY1)
    assert_rows_equal(
        totals(loader.store),
        [("bsc", "A", 75, 1160, 9, DAY1), *EXPECTED_TWO_DAY_TOTALS[1:]],
    )


def test_rerun_without_legs_preserves_stored_rows(loader):
    loader.backfill(DAY1, DAY2)
    assert (
        replace(loader, excluded_tokens=["T2"]).backfill(DAY1, DAY2).records_processed
        == 0
    )
    assert_rows_equal(totals(loader.store), EXPECTED_TWO_DAY_TOTALS)
    assert loader.store.read(HOURLY).count() == 7


@pytest.mark.parametrize(
    "fault", ["[SPARK_JOB_CANCELLED] Job 1 cancelled", "All executors are gone"]
)
def test_non_source_error_is_not_retried_per_day(loader, monkeypatch, fault):
    read_calls = []

    def failing_read(_tree, chain_days):
        read_calls.append(chain_days)
        raise PySparkRuntimeError(fault)

    monkeypatch.setattr(ParquetTree, "read_chain_days", failing_read)
    with pytest.raises(PySparkRuntimeError):
        loader.run_daily(DAY2)
    assert len(read_calls) == 1


def test_corrupt_source_file_fails_only_its_chain_day(loader, settings, tmp_path):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    (tmp_path / "source/chain=bsc/date=2024-01-01/hour=0/broken.parquet").write_text(
        "not Parquet"
    )
    [failure] = loader.start(DAY3, days=2).failures
    assert "broken.parquet" in failure.error_message
    assert not loader.store.initialized
    assert_rows_equal(
        totals(loader.store),
        [("bsc", "A", 1, 100, 1, DAY2), ("eth", "A", 1, 100, 1, DAY1)],
    )
    outcomes = [row[3:] for row in to_sorted_rows(read_run_log(loader.store))]
    assert outcomes == [("failed", 0), ("success", 2), ("success", 2), ("success", 0)]


def test_corrupt_store_file_fails_only_its_chain_and_retry_recovers(
    spark, loader, tmp_path
):
    loader.store.import_history(
        {DAILY: table(spark, "stored_daily", [("eth", DAY3, "Z", 1, 1, 1)])}
    )
    [data_file] = tmp_path.glob("store/daily/chain_id=eth/*/*.parquet")
    original_bytes = data_file.read_bytes()
    data_file.write_text("not Parquet")
    loader.backfill(DAY1, DAY1)
    assert_rows_equal(
        read_run_log(loader.store),
        [(1, "bsc", DAY1, "success", 8), (2, "eth", DAY1, "failed", 0)],
    )
    assert_rows_equal(
        totals(loader.store),
        [("bsc", "A", 4, 360, 1, DAY1), *EXPECTED_TWO_DAY_TOTALS[1:3]],
    )

    data_file.write_bytes(original_bytes)
    [retry_attempt] = loader.retry_failed(DAY1).attempts
    assert (retry_attempt.chain_id, retry_attempt.status) == ("eth", "success")
    assert_rows_equal(
        totals(loader.store).filter("chain_id = 'eth'"),
        [EXPECTED_TWO_DAY_TOTALS[3], ("eth", "Z", 1, 1, 1, DAY3)],
    )


@pytest.mark.parametrize("imported", [False, True])
def test_load_skips_closed_partitions_unless_one_is_reloaded(
    spark, loader, tmp_path, imported
):
    old_days = days_before(DAY1, 20)
    history = {
        DAILY: table(
            spark, "stored_daily", [("bsc", day, "Z", 1, 1, 1) for day in old_days]
        )
    }
    if imported:
        history[TOTALS] = table(
            spark, "stored_totals", [("bsc", "Z", 20, 20, 20, old_days[0])]
        )
    loader.store.import_history(history, counted_through=old_days[-1])
    loader.run_daily(DAY2)

    for day in old_days[:13]:
        [data_file] = tmp_path.glob(f"store/daily/chain_id=bsc/date={day}/*.parquet")
        original_bytes = data_file.read_bytes()
        data_file.write_text("not Parquet")
    assert not loader.run_daily(DAY3).failures
    assert_rows_equal(
        totals(loader.store),
        [*EXPECTED_TWO_DAY_TOTALS, ("bsc", "Z", 20, 20, 20, old_days[0])],
    )

    for day in old_days[:13]:
        next(
            tmp_path.glob(f"store/daily/chain_id=bsc/date={day}/*.parquet")
        ).write_bytes(original_bytes)
    loader.source.append(
        swaps(spark, [Swap(date=old_days[0], request=make_linear_request("Z", "Z"))])
    )
    loader.backfill(old_days[0], old_days[0])
    assert_rows_equal(
        totals(loader.store),
        [*EXPECTED_TWO_DAY_TOTALS, ("bsc", "Z", 21, 219, 20, old_days[0])],
    )


def test_restate_rewrites_only_days_with_newly_excluded_legs(spark, loader, caplog):
    loader.store.import_history(
        {DAILY: table(spark, "stored_daily", [("bsc", DAY3, "Z", 1, 1, 1)])}
    )
    loader.source.append(swaps(spark, [Swap("sol", input_token="t0")]))
    loader = replace(loader, chains=["bsc", "eth", "sol"])
    loader.backfill(DAY1, DAY2)
    result = replace(loader, excluded_tokens=[*EXCLUDED, "t0"]).restate(EXCLUDED)
    assert [(attempt.chain_id, attempt.run_date) for attempt in result.attempts] == [
        ("sol", DAY1),
        ("bsc", DAY2),
    ]
    assert_rows_equal(
        totals(loader.store),
        [
            ("bsc", "A", 4, 360, 1, DAY1),
            *EXPECTED_TWO_DAY_TOTALS[1:],
            ("bsc", "Z", 1, 1, 1, DAY3),
        ],
    )
    assert_rows_equal(
        loader.store.read(HOURLY).select("chain_id", "date").distinct(),
        [("bsc", DAY1), ("eth", DAY1)],
    )
    assert "no source files for 2024-01-03" in caplog.text


def test_unreachable_source_is_logged_as_failed(spark, loader, tmp_path):
    with pytest.raises(FileNotFoundError):
        replace(loader, source=ParquetTree(spark, tmp_path / "absent")).run_daily(DAY2)
    assert_rows_equal(read_run_log(loader.store).select("status"), [("failed",)] * 2)


@pytest.mark.parametrize("fatal", TABLES, ids=lambda table_def: table_def.name)
def test_restart_recovers_from_crash_at_any_table_write(
    spark, loader, monkeypatch, fatal
):
    loader.store.import_history(
        {TOTALS: table(spark, "stored_totals", [("bsc", "Z", 2, 2, 2, DAY1)])}
    )
    original_write = Store._write

    def failing_write(store, table_def, *args):
        if table_def is fatal:
            raise SystemExit
        original_write(store, table_def, *args)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Store, "_write", failing_write)
        loader.start(DAY3, days=2)
    assert loader.store.read(LOG).isEmpty()

    loader.start(DAY3, days=2)
    assert_rows_equal(
        totals(loader.store), [*EXPECTED_TWO_DAY_TOTALS, ("bsc", "Z", 2, 2, 2, DAY1)]
    )
    assert_rows_equal(
        get_load_status(
            *map(loader.store.read, TABLES),
            build_chain_days(["bsc"], [DAY1, DAY2, DAY3]),
        ),
        [
            ("bsc", DAY1, 5, 3, 7, 7, 10, "success"),
            ("bsc", DAY2, 1, 1, 1, 1, 10, "success"),
            ("bsc", DAY3, 0, 0, 0, 0, 10, None),
        ],
    )


def test_onboarding_does_not_rewrite_other_chains(loader, tmp_path, caplog):
    replace(loader, chains=["bsc"]).backfill(DAY1, DAY2)
    files_before = set(tmp_path.glob("store/*/chain_id=bsc/**/*.parquet"))
    loader.onboard("eth", DAY3)
    assert (
        files_before
        and set(tmp_path.glob("store/*/chain_id=bsc/**/*.parquet")) == files_before
    )
    assert_rows_equal(totals(loader.store), EXPECTED_TWO_DAY_TOTALS)
    assert "no source files" not in caplog.text
    assert len(replace(loader, chains=["sol"]).onboard("sol", DAY3).attempts) == 7
    assert "no source files" in caplog.text


def test_catch_up_reloads_only_missing_or_late_data(spark, loader):
    loader.run_daily(DAY2)
    loader.source.append(
        swaps(spark, [Swap(chain_id="eth", order_id="late"), Swap(date=DAY3)])
    )
    attempts = loader.catch_up(as_of=DAY3).attempts
    assert [(attempt.chain_id, attempt.run_date) for attempt in attempts] == [
        ("eth", DAY1),
        ("bsc", DAY2),
    ]
    assert_rows_equal(
        totals(loader.store),
        [*EXPECTED_TWO_DAY_TOTALS[:3], ("eth", "A", 2, 200, 2, DAY1)],
    )
    assert not loader.catch_up(as_of=DAY3).attempts
    assert len(loader.catch_up(as_of=DAY3 + dt.timedelta(days=1)).attempts) == 1
