"""Tests for the built-in queries on a freshly loaded store, which must pass the audits."""

import pytest

from routelens.jobs.load import Loader
from routelens.queries import audits, reports, usage
from routelens.queries.live import LiveDataset
from routelens.sources.swap_tree import ParquetTree
from routelens.store import Store
from tests.comparing import assert_rows_equal
from tests.samples import DAY1, DAY2, EXCLUDED, WORKED_EXAMPLE, swaps


@pytest.fixture(scope="module")
def live(spark, tmp_path_factory):
    source = ParquetTree(spark, tmp_path_factory.mktemp("source"))
    source.append(swaps(spark, WORKED_EXAMPLE).drop("file_id"))
    loader = Loader(
        source,
        Store(spark, tmp_path_factory.mktemp("store")).create(),
        ["bsc"],
        EXCLUDED,
    )
    loader.backfill(DAY1, DAY2)
    return LiveDataset(loader, [DAY1])


def test_queries_read_full_store_and_selected_source_dates(spark, live):
    assert_rows_equal(reports.kpi_all_time(spark, live), [("bsc", 8, 5, 3)])
    assert_rows_equal(
        usage.period_share(spark, live).select("dex_name", "usage_count"),
        [("A", 4), ("B", 2), ("C", 1)],
    )


def test_audits_pass_after_fresh_load(spark, live):
    assert_rows_equal(audits.hourly_daily_reconciliation(spark, live), [])
    assert_rows_equal(
        audits.totals_drift_audit(spark, live).select("finding"), [("equal",)] * 3
    )
    assert_rows_equal(
        audits.run_log_audit(spark, live).select("finding"), [("agrees",)] * 2
    )
    assert_rows_equal(audits.load_preview(spark, live), [("bsc", DAY1, 8, 0, 0, 0)])


def test_every_swap_is_matched_to_its_source_file(spark, live):
    impact_df = audits.late_swap_impact(spark, live).select(
        "chain_id", "swap_count", "unlisted"
    )
    assert_rows_equal(impact_df, [("bsc", 8, 0), ("eth", 1, 0)])


def test_raw_feed_requires_folder_dataset(spark, live):
    with pytest.raises(ValueError, match="swap_feed"):
        audits.feed_reconciliation(spark, live)
