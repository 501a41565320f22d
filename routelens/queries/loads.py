"""Queries that initialize and load a store."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    equal_null,
    expr,
    isnotnull,
    lit,
)

from routelens.days import ChainDay, days_before, utc_now
from routelens.functions.times import ALL_TIME
from routelens.jobs.deploy import deploy
from routelens.jobs.load import INITIAL_DAYS
from routelens.jobs.report import Report
from routelens.operators import rollups, totals
from routelens.operators.dashboard import filter_rollup, union_rollups
from routelens.plans.columns import union_by_name
from routelens.plans.parameters import (
    collect_parameters,
    count_by_chain_day,
    within_chain_days,
)
from routelens.plans.scratch import materialize
from routelens.queries.inputs import (
    AS_OF,
    get_filtered_legs,
    create_output_folder,
    history,
    create_store,
    read_totals,
    tree_loader,
)
from routelens.schemas import MEASURES, VENUE_KEY, VENUE_DAY_KEY, VENUE_HOUR_KEY
from routelens.sources.dataset import Dataset, open_dataset
from routelens.store import DAILY, HOURLY, LOG, ROLLUPS, TABLES, TOTALS, Store
from routelens.store.catalog import register_tables, unregister_tables


def init_store(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Return row counts per table after creating a store, importing history and rerunning initialization."""
    data = open_dataset(spark, dataset)
    store = Store(spark, create_output_folder(data, "store")).create()

    def snapshot_row_counts(column_name: str) -> DataFrame:
        return materialize(
            store.row_counts().select("table_name", col("row_count").alias(column_name))
        )

    initial_counts = snapshot_row_counts("rows_at_creation")
    store.import_history(history(data, TABLES))
    loaded_counts = snapshot_row_counts("rows_loaded")
    store.create().register_views()
    return initial_counts.join(loaded_counts, "table_name").join(
        snapshot_row_counts("rows_after_second_init"), "table_name"
    )


def store_health_check(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Report table existence and row counts for a store that has the rollups but no run log."""
    data = open_dataset(spark, dataset)
    store = Store(spark, create_output_folder(data, "store")).create(ROLLUPS)
    store.import_history(history(data, ROLLUPS))
    return store.row_counts()


def daily_run(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF
) -> DataFrame:
    """Run the daily job on the stored history and return the previous day's hourly and daily rows and all totals."""
    data = open_dataset(spark, dataset)
    store, [yesterday] = create_store(data, TABLES), days_before(as_of, 1)
    with tree_loader(data, store, [yesterday]) as loader:
        loader.run_daily(as_of)
    rollups_df = union_rollups(
        *(filter_rollup(store.read(table), date=yesterday) for table in ROLLUPS)
    )
    return rollups_df.select(
        "chain_id",
        "bucket",
        "dex_name",
        *MEASURES,
        col("percentage").cast("double"),
        "first_seen",
    )


def initial_backfill(
    spark: SparkSession,
    dataset: str | Dataset,
    as_of: dt.date = AS_OF,
    days: int = INITIAL_DAYS,
) -> DataFrame:
    """Backfill the last `days` days into a new store and return its totals."""
    data = open_dataset(spark, dataset)
    store = create_store(data)
    with tree_loader(data, store, days_before(as_of, days)) as loader:
        loader.start(as_of, mode="init", days=days)
    return read_totals(store)


def range_backfill(
    spark: SparkSession,
    dataset: str | Dataset,
    as_of: dt.date = AS_OF,
    older_chains: Sequence[str] = ("bsc", "sol"),
) -> DataFrame:
    """Backfill the last week for all chains, then the week before for `older_chains`, and return the totals."""
    data = open_dataset(spark, dataset)
    store = create_store(data)
    backfill_days = days_before(as_of, 14)
    prior_week = backfill_days[:7]
    last_week = backfill_days[7:]
    with tree_loader(data, store, backfill_days) as loader:
        loader.backfill(last_week[0], last_week[-1])
        loader.backfill(prior_week[0], prior_week[-1], older_chains)
    active_days = (
        store.read(DAILY).groupBy(*VENUE_KEY).agg(count("*").alias("active_days"))
    )
    return read_totals(store).join(active_days, list(VENUE_KEY))


def onboard_chain(
    spark: SparkSession,
    dataset: str | Dataset,
    as_of: dt.date = AS_OF,
    chain: str = "zenq",
) -> DataFrame:
    """Add a chain to a store with existing history, backfill its last week and return the totals."""
    data = open_dataset(spark, dataset)
    store = create_store(data, TABLES)
    with tree_loader(data, store, days_before(as_of, INITIAL_DAYS)) as loader:
        replace(loader, chains=[*loader.chains, chain]).onboard(chain, as_of)
    return read_totals(store)


def catch_up_reload(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF
) -> DataFrame:
    """Reload chain-days that were missed or have late-arriving files and return the daily table."""
    data = open_dataset(spark, dataset)
    store = create_store(data, [HOURLY, DAILY, LOG])
    with tree_loader(data, store) as loader:
        result = loader.catch_up(as_of, listing=data.table("source_files"))
    reloaded = [
        ChainDay(attempt.run_date, attempt.chain_id)
        for attempt in result.attempts
        if attempt.records_processed
    ]
    return store.read(DAILY).select(
        *VENUE_DAY_KEY, *MEASURES, within_chain_days(reloaded).alias("reloaded")
    )


def raw_to_dashboard(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF
) -> DataFrame:
    """Run an initial deployment (create, backfill, report) and return the headline KPIs for every selection."""
    data = open_dataset(spark, dataset)
    store = Store(spark, create_output_folder(data, "store"))
    report = Report(spark, create_output_folder(data, "report"))
    with tree_loader(data, store, days_before(as_of, INITIAL_DAYS)) as loader:
        deployment = deploy(loader, report, as_of)
    if deployment.report_error and deployment.load.records_processed:
        raise deployment.report_error
    return report.headlines()


def replace_chain_days(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Overwrite the hourly partitions that have swaps and return the table, flagging rewritten rows as `fresh`."""
    data = open_dataset(spark, dataset)
    store = create_store(data, [HOURLY])
    load_time = lit(utc_now())
    store.write(
        {
            HOURLY: materialize(
                rollups.aggregate_hourly_usage(get_filtered_legs(data))
            ).withColumn("created_at", load_time)
        }
    )
    return store.read(HOURLY).select(
        *VENUE_HOUR_KEY, *MEASURES, equal_null("created_at", load_time).alias("fresh")
    )


def merge_totals(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Merge the daily usage of all swaps into the stored totals and return each row with its merge action."""
    data = open_dataset(spark, dataset)
    batches = materialize(
        rollups.aggregate_daily_usage(get_filtered_legs(data)).withColumn(
            "created_at", current_timestamp()
        )
    )
    merged = materialize(totals.merge_totals(data.table("stored_totals"), batches))
    store = create_store(data)
    store.write({TOTALS: merged})
    return read_totals(store).join(merged.select(*VENUE_KEY, "action"), list(VENUE_KEY))


def rebuild_totals(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Rebuild the totals table from the stored daily rows and return it."""
    store = create_store(open_dataset(spark, dataset), [DAILY])
    store.rebuild_totals()
    return read_totals(store)


def exclusion_restatement(
    spark: SparkSession, dataset: str | Dataset, earlier_note: str = "test token"
) -> DataFrame:
    """Load rollups excluding only tokens noted as `earlier_note`, then restate them with the full exclusion list."""
    data = open_dataset(spark, dataset)
    earlier_exclusions = data.table("excluded_tokens").filter(
        col("note") == earlier_note
    )
    earlier_tokens = [
        row["token"] for row in collect_parameters(earlier_exclusions, "tokens")
    ]
    store = create_store(data)
    join_keys = ["chain_id", "bucket", "dex_name"]
    with tree_loader(data, store) as loader:
        chain_day_counts = count_by_chain_day(
            filter_rollup(data.table("swaps"), data.chains)
        )
        replace(loader, excluded_tokens=earlier_tokens).load(chain_day_counts)
        baseline = materialize(
            union_rollups(*map(store.read, ROLLUPS)).selectExpr(
                *join_keys, "usage_count AS earlier_legs"
            )
        )
        restated = [
            ChainDay(attempt.run_date, attempt.chain_id)
            for attempt in loader.restate(earlier_tokens).attempts
        ]
    comparison = union_rollups(*map(store.read, ROLLUPS)).join(baseline, join_keys)
    return comparison.select(
        *join_keys,
        *MEASURES,
        col("percentage").cast("double"),
        "first_seen",
        expr("earlier_legs - usage_count AS removed_legs"),
        (isnotnull("date") & within_chain_days(restated)).alias("restated"),
    )


def store_sql_catalog(
    spark: SparkSession, dataset: str | Dataset, as_of: dt.date = AS_OF
) -> DataFrame:
    """Summarize the store's catalog tables from a new Spark session, before and after the daily job."""
    data = open_dataset(spark, dataset)
    store = create_store(data, TABLES)
    namespace = f"routelens_{uuid.uuid4().hex}"

    def snapshot_catalog(stage: str) -> DataFrame:
        session = spark.newSession()
        tables = union_by_name(
            session.table(f"{namespace}.{table.sql_name}").withColumn(
                "table_name", lit(table.sql_name)
            )
            for table in TABLES
        )
        bucket = coalesce(
            coalesce("date", "run_date").cast("string"), lit(ALL_TIME)
        ).alias("bucket")
        grouped = tables.groupBy(
            lit(stage).alias("stage"), "table_name", "chain_id", bucket
        )
        summary = grouped.agg(
            count("*").alias("row_count"), *rollups.rollup_aggregates()
        )
        summary.write.parquet(
            path := f"{create_output_folder(data, 'catalog')}/{stage}"
        )
        return spark.read.schema(summary.schema).parquet(path)

    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION '{create_output_folder(data, 'namespace')}'"
    )
    try:
        register_tables(spark, store.folder.path, namespace)
        before = snapshot_catalog("before")
        with tree_loader(data, store, days_before(as_of, 1)) as loader:
            loader.run_daily(as_of)
        return before.union(snapshot_catalog("after"))
    finally:
        unregister_tables(spark, namespace)
        spark.sql(f"DROP NAMESPACE {namespace}")
