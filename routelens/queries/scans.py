"""Queries that read and write files: partitioned sources, the JSON feed and exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, isnotnull, lit

from routelens.operators.dashboard import sort_for_report
from routelens.operators.legs import swap_legs
from routelens.operators.rollups import aggregate_daily_usage
from routelens.plans.columns import union_by_name
from routelens.plans.concurrency import run_concurrently
from routelens.plans.groups import with_presorted_row_number
from routelens.queries.inputs import create_output_folder, history, swap_filter
from routelens.schemas import MEASURES, VENUE_HOUR_KEY
from routelens.sources import exports, swap_tree
from routelens.sources.dataset import Dataset, open_dataset
from routelens.sources.feed import parse_feed_swaps, read_daily_feed, write_daily_feed
from routelens.store import ROLLUPS, Table


def scan_partitioned_swaps(
    spark: SparkSession, dataset: str | Dataset, chain: str = "bsc"
) -> DataFrame:
    """Read one chain from swaps partitioned by chain/date/hour and register it as the `chain_swaps` view."""
    return _build_parquet_tree(open_dataset(spark, dataset)).create_view(
        "chain_swaps", [chain]
    )


def scan_date_range(
    spark: SparkSession,
    dataset: str | Dataset,
    begin: str = "2025-03-10 00:00:00",
    end: str = "2025-03-13 00:00:00",
) -> DataFrame:
    """Count swaps, requests and orders per hour, reading whole date partitions from `begin` to `end`."""
    swaps = _build_parquet_tree(open_dataset(spark, dataset)).read_between(begin, end)
    return swaps.groupBy("chain_id", "date", "hour").agg(
        count("*").alias("swap_count"),
        count("request").alias("with_request"),
        count_distinct("order_id").alias("unique_orders"),
    )


def scan_ndjson(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Parse the JSON feed into swaps, dropping lines that aren't a single JSON object."""
    swaps = parse_feed_swaps(open_dataset(spark, dataset).table("swap_feed"))
    return swaps.select(
        *swaps.drop("request").columns,
        "request",
        isnotnull("request").alias("has_request"),
    )


def union_sources(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Aggregate daily usage over the union of the Parquet swaps and the JSON feed, without deduplication."""
    data = open_dataset(spark, dataset)
    path = f"{create_output_folder(data, 'feed')}/lines"
    write_daily_feed(data.table("swap_feed"), path)
    swaps = swap_tree.union_sources(
        {"parquet": data.table("swaps"), "feed": read_daily_feed(spark, path)}
    )
    return aggregate_daily_usage(
        swap_legs(swap_filter(data).apply(swaps)),
        expr("count_if(source = 'feed') AS feed_legs"),
    )


def export_json_records(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Export the three rollups as JSON in report order and read them back with each record's position."""
    data = open_dataset(spark, dataset)
    export_dir = create_output_folder(data, "export")

    def round_trip(table: Table, df: DataFrame) -> DataFrame:
        path = f"{export_dir}/{table.name}"
        exports.write_json_records(sort_for_report(df), path)
        records = exports.read_json_records(spark, path, df.schema)
        return records.withColumn("table_name", lit(table.name)).withColumnRenamed(
            table.stamp, "stamp"
        )

    exported_dfs = run_concurrently(
        spark,
        [partial(round_trip, *rollup) for rollup in history(data, ROLLUPS).items()],
    )
    numbered = with_presorted_row_number(
        union_by_name(exported_dfs),
        ["table_name"],
        exports.FILE_SPLIT_COLUMNS,
        "position",
    )
    return numbered.select(
        "table_name", "position", *VENUE_HOUR_KEY, *MEASURES, "first_seen", "stamp"
    )


def export_csv(spark: SparkSession, dataset: str | Dataset) -> DataFrame:
    """Export the daily rollup as CSV and read it back. The round trip is lossless."""
    data = open_dataset(spark, dataset)
    daily = data.table("stored_daily")
    path = f"{create_output_folder(data, 'export')}/daily"
    exports.write_csv(daily, path)
    return exports.read_csv(spark, path, daily.schema)


def _build_parquet_tree(data: Dataset) -> swap_tree.ParquetTree:
    tree = swap_tree.ParquetTree(data.spark, create_output_folder(data, "source"))
    tree.append(data.table("swaps"))
    return tree
