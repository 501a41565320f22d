"""Scalability tests: pushdown, JVM-only execution, skew handling and safe use of scratch storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from routelens.files import TempFolder
from routelens.operators import dashboard, rollups, routing, swap_audits
from routelens.operators.legs import SwapFilter, swap_legs
from routelens.plans import parameters
from routelens.plans.concurrency import run_concurrently
from routelens.plans.groups import with_row_number, with_group_total
from routelens.plans.scratch import (
    materialize,
    materialize_and_count,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from routelens.plans.writing import create_rebalanced_writer
from routelens.queries import audits, scans, usage
from routelens.sources.dataset import FolderDataset
from tests.comparing import assert_tables_equal

SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def raw_swaps(spark, small_dataset):
    return FolderDataset(spark, small_dataset).table("swaps")


@pytest.fixture
def one_hot_chain(spark):
    df = spark.range(60_000, numPartitions=12)
    return df.selectExpr(
        "if(id % 10 = 0, 'eth', 'bsc') AS chain_id",
        "md5(string(id)) AS name",
        "id % 7 AS legs",
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(settings, raw_swaps):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        rollups.aggregate_hourly_usage(
            swap_legs(SwapFilter(["bsc", "eth"], ["T0", "T9"]).apply(raw_swaps))
        )
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in ("In(chain", "Not(In(input_token", "IsNotNull(request)")
    )
    assert "block_time" not in read_schema and "file_id" not in read_schema


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        (swap_legs, 0),
        (swap_audits.bad_requests, 0),
        (swap_audits.weight_split_audit, 1),
        (swap_audits.request_schema_drift, 1),
        (routing.venue_baskets, 1),
        (routing.hop_transitions, 1),
        (
            lambda swaps_df: rollups.aggregate_hourly_and_daily_usage(
                swap_legs(swaps_df)
            ),
            2,
        ),
        (rollups.block_time_usage, 2),
        (rollups.deduplicated_daily_usage, 3),
    ],
)
def test_requests_are_parsed_in_single_jvm_plan_node(raw_swaps, operator, shuffles):
    plan = get_executed_plan(operator(raw_swaps))
    assert sum("from_json" in node for node in plan.splitlines()) == 1
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (usage.route_legs, 0),
        (scans.scan_ndjson, 0),
        (audits.swap_filter_funnel, 1),
        (usage.hourly_usage, 2),
    ],
)
def test_queries_parse_without_extra_shuffles(spark, small_dataset, query, shuffles):
    assert get_executed_plan(query(spark, small_dataset)).count("Exchange") == shuffles


def test_top_venues_applies_group_limit_before_shuffle(spark, small_dataset):
    plan = get_executed_plan(
        dashboard.top_venues(FolderDataset(spark, small_dataset).table("stored_totals"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_distributed_row_number_matches_window_function(settings, one_hot_chain):
    settings(SMALL_PARTITIONS)
    order_by = [desc("legs"), "name"]
    ranked_df = with_row_number(one_hot_chain, ["chain_id"], order_by, "rank")
    assert len(ranked_df.inputFiles()) >= 8
    window_row_number = (
        row_number()
        .over(Window.partitionBy("chain_id").orderBy(*order_by))
        .cast("bigint")
    )
    assert_tables_equal(ranked_df, one_hot_chain.withColumn("rank", window_row_number))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_group_total_keeps_skewed_key_distributed(
    settings, one_hot_chain, broadcast_limit
):
    settings(
        {**SMALL_PARTITIONS, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    materialized_df = materialize(with_group_total(one_hot_chain, ["chain_id"], "legs"))
    assert (
        materialized_df.groupBy("_metadata.file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 10_000
    )


def test_skewed_partition_is_written_by_multiple_tasks(
    settings, one_hot_chain, tmp_path
):
    settings(SMALL_PARTITIONS)
    create_rebalanced_writer(one_hot_chain, ["chain_id"]).parquet(f"{tmp_path}/table")
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("table/chain_id=bsc/*.parquet")
    ]
    assert sum(row_counts) == 54_000 and max(row_counts) <= 10_000


def test_materialized_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        [(df, count)] = run_concurrently(
            spark, [lambda: materialize_and_count(spark.range(5))]
        )
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert (
            count == 5
            and data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and data_file.exists()
        )
    assert not data_file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TempFolder(spark, tmp_path)


def test_collect_parameters_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(parameters, "MAX_PARAMETER_ROWS", 3)
    assert len(parameters.collect_parameters(spark.range(3), "ids")) == 3
    with pytest.raises(ValueError):
        parameters.collect_parameters(spark.range(4), "ids")


def test_materialized_data_can_be_released_early_or_outlive_its_scope(spark):
    with scratch_scope(spark) as retain:
        materialized_df = materialize(spark.range(5))
        retained_df = retain(materialized_df)
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        release(materialized_df, spark.range(1))
        assert not data_file.exists()
    assert retained_df.count() == 5


def test_opening_dataset_sets_only_config_required_for_correctness(
    spark, small_dataset
):
    session = spark.newSession()
    for key in (
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
        "spark.sql.files.openCostInBytes",
    ):
        session.conf.unset(key)
    conf_before = session.conf.getAll
    FolderDataset(session, small_dataset)
    assert session.conf.getAll == {
        **conf_before,
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
