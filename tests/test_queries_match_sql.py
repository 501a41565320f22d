"""Tests that queries return the same columns, types and rows as their SQL definitions."""

import json

import pytest

from routelens.queries.catalog import get_all_queries, has_sql, load_sql_definition
from routelens.queries.scans import scan_ndjson
from tests.comparing import assert_tables_equal, run_sql

EXACT_QUERIES = [
    name for name in get_all_queries() if has_sql(name) and name != "scan_ndjson"
]

TIME_SENSITIVE_QUERIES = [
    "block_time_usage",
    "late_swap_impact",
    "source_hour_gaps",
    "hourly_series",
    "export_csv",
]


@pytest.mark.parametrize("name", TIME_SENSITIVE_QUERIES)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(
    spark, settings, small_dataset, name
):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_tables_equal(
        get_all_queries()[name](spark, small_dataset),
        run_sql(load_sql_definition(name), small_dataset),
    )


def test_feed_scan_matches_sql_ignoring_json_formatting(spark, dataset):
    actual = scan_ndjson(spark, dataset).toArrow()
    expected = run_sql(load_sql_definition("scan_ndjson"), dataset)
    assert_tables_equal(
        actual.drop_columns("request"), expected.drop_columns("request")
    )
    requests = (
        result.sort_by("line_id")["request"].to_pylist()
        for result in (actual, expected)
    )
    assert all(
        actual_json == expected_json
        or json.loads(actual_json) == json.loads(expected_json)
        for actual_json, expected_json in zip(*requests, strict=True)
    )
