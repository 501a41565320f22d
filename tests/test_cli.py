"""The command line, end to end. The unreadable file and bad request are made up for the tests."""

import pytest

from routelens.cli import main
from routelens.sources.swap_tree import ParquetTree
from routelens.store import Store
from tests.samples import DAY1, WORKED_EXAMPLE, Swap, swaps


@pytest.fixture
def options(spark, tmp_path):
    ParquetTree(spark, tmp_path / "source").append(
        swaps(spark, [*WORKED_EXAMPLE, Swap(request="{")])
    )
    (tmp_path / "options").write_text(
        f"""--source {tmp_path}/source --store {tmp_path}/store --report {tmp_path}/report
            --chains bsc,eth --excluded-tokens T0  # a test token
            --as-of 2024-01-03 --days 2"""
    )
    return f"@{tmp_path}/options"


def test_deploy_check_and_export(options, tmp_path, capsys):
    assert main(["check", options]) == 1
    assert main(["deploy", options]) == 0
    assert "Total records processed: 12" in capsys.readouterr().out
    assert main(["check", options]) == 0
    statement = "SELECT sum(usage_count) AS legs FROM dex_usage_total"
    assert main(["sql", statement, options, "--csv", f"{tmp_path}/legs"]) == 0
    assert next(tmp_path.glob("legs/*.csv")).read_text() == "legs\n9\n"


def test_failures_return_nonzero_exit_code(options, tmp_path):
    assert main(["init", options, "--history", str(tmp_path)]) == 1
    assert main(["init", options]) == 0
    assert main(["report", options]) == 1
    assert main(["backfill", "2024-01-02", "2024-01-01", options]) == 1
    (tmp_path / "source/chain=bsc/date=2024-01-02/hour=0/broken.parquet").write_text(
        "not Parquet"
    )
    assert main(["load", options, "--mode", "daily"]) == 1


def test_ingest_and_quarantine(options, tmp_path, capsys):
    assert main(["ingest", options, "--state", f"{tmp_path}/state"]) == 0
    assert main(["quarantine", f"{tmp_path}/quarantine", options]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT concat(count(*), ' daily rows') FROM dex_usage_daily",
                options,
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "2024-01-01 bsc: 1 bad requests" in output and "5 daily rows" in output


@pytest.mark.parametrize(
    ("subject", "table", "rows"),
    [
        ("new-venues", "alerts", 4),
        ("venue-windows", "windows", 16),
        ("order-sessions", "spans", 7),
        ("clean-swaps", "swaps", 11),
    ],
)
def test_watch(spark, options, tmp_path, subject, table, rows):
    Store(spark, tmp_path / "store").create()
    assert main(["watch", subject, options, "--state", f"{tmp_path}/state"]) == 0
    assert spark.read.parquet(f"{tmp_path}/state/{table}").count() == rows
    assert main(["compact", subject, options, "--state", f"{tmp_path}/state"]) == 0
    assert spark.read.parquet(f"{tmp_path}/state/{table}").count() == rows


def test_query_on_folder_with_argument_overrides(spark, small_dataset, capsys):
    assert (
        main(
            [
                "query",
                "cross_chain_venue_matrix",
                "--folder",
                small_dataset,
                "--set",
                "chains=sol,eth",
            ]
        )
        == 0
    )
    assert "|sol_usage|eth_usage|total_usage|" in capsys.readouterr().out
    assert (
        main(["query", "kpi_all_time", "--folder", small_dataset, "--set", "chain=bsc"])
        == 1
    )
    assert main(["query", "kpi_all_time"]) == 1


def test_query_uses_deployment_date_range(options, capsys):
    assert main(["query", "source_hour_gaps", options]) == 0
    assert (
        "|eth     |2024-01-01 01:00:00|2024-01-03 00:00:00|47   |"
        in capsys.readouterr().out
    )


def test_queries_read_full_source_unless_date_range_is_given(spark, tmp_path):
    def run_query(name, *extra_args):
        deployment_args = f"--source {tmp_path}/source --store {tmp_path}/store --chains bsc --as-of 2024-01-11".split()
        assert (
            main(
                [
                    "query",
                    name,
                    *deployment_args,
                    *extra_args,
                    "--json",
                    output := f"{tmp_path}/{name}{len(extra_args)}",
                ]
            )
            == 0
        )
        return spark.read.json(output)

    daily_swaps = [Swap(date=DAY1.replace(day=day)) for day in range(1, 11)]
    ParquetTree(spark, tmp_path / "source").append(swaps(spark, daily_swaps))
    Store(spark, tmp_path / "store").create()
    assert (
        run_query("period_share").first()["usage_count"]
        == run_query("reload_plan").count()
        == 10
    )
    assert (
        run_query("period_share", "--between", "2024-01-02", "2024-01-04").first()[
            "usage_count"
        ]
        == 3
    )
