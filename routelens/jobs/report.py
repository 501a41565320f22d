"""Report jobs that publish the dashboard's metrics and chart series as tables for a front end to render."""

from __future__ import annotations

import datetime as dt
import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from routelens.days import utc_now
from routelens.files import NO_CHECKSUM_FILES, Folder
from routelens.functions.ratios import unrounded_percentage
from routelens.functions.times import ALL_TIME, day_label
from routelens.operators import dashboard
from routelens.plans.columns import union_by_name
from routelens.plans.concurrency import run_concurrently
from routelens.plans.groups import with_group_total
from routelens.plans.parameters import create_parameter_df
from routelens.plans.scratch import materialize_and_count, scratch_scope
from routelens.plans.sizing import repartition_by_range
from routelens.plans.writing import create_prepartitioned_writer, replace_table
from routelens.schemas import CHAIN_DAY_KEY
from routelens.sources.exports import write_json_records
from routelens.store import DAILY, HOURLY, ROLLUPS, Store, Table

logger = logging.getLogger(__name__)

MANIFEST = "manifest.json"

_EDITIONS = ("edition-a", "edition-b")
_VIEW_KEYS = ("chain_id", "selection")
_POINT_SCHEMA = (
    "chain_id string, panel string, bucket string, label string, value double"
)
_VIEW_SCHEMA = "chain_id string, selection string, panel string, bucket string, label string, value double"
_HEADLINE_SCHEMA = (
    "chain_id string, selection string, total_usage bigint, unique_orders bigint, active_dexes bigint, "
    "top_dex string, top_usage bigint"
)
_DAILY_PANELS = {"daily": "usage_count", "daily_percent": "share"}


class EmptyStoreError(RuntimeError):
    """Raised when there is nothing to report because no data has been loaded."""


class _EditionPublisher(ABC):
    """Blue-green publisher for a folder with two editions and a manifest that points to the active one.

    Publishing writes the inactive edition and then switches the manifest, so a failure leaves the active one intact.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def publish(
        self, store: Store, chains: Sequence[str], date: dt.date | None = None
    ) -> None:
        """Publish a new edition for the given chains and for one date or all dates. The store is not modified."""

        def snapshot_table(table: Table) -> tuple[DataFrame, int]:
            """Scan a table's many partitions once, so that all panels use a consistent snapshot."""
            return materialize_and_count(
                dashboard.filter_rollup(self._offered(store, table), chains, date)
            )

        store.require(ROLLUPS)
        if store.is_empty(HOURLY) and store.is_empty(DAILY):
            raise EmptyStoreError(
                f"the store at {store.folder.path} has neither hourly nor daily rows"
            )
        edition = next(
            name for name in _EDITIONS if name != self.manifest().get("edition")
        )
        with scratch_scope(self.spark):
            rollups, counts = zip(
                *run_concurrently(
                    self.spark, [partial(snapshot_table, table) for table in ROLLUPS]
                )
            )
            self._write(self.folder.join(edition), date, *rollups)
        manifest = {
            "edition": edition,
            "generated_at": utc_now().isoformat(),
            "chains": sorted(set(chains)),
            "date": date.isoformat() if date else ALL_TIME,
            "records": {
                table.name: count for table, count in zip(ROLLUPS, counts, strict=True)
            },
        }
        self.folder.replace_json(MANIFEST, manifest)
        logger.info("Published the report at %s", self.folder.join(edition))

    def manifest(self) -> dict:
        """Return the active edition's name, generation time and inputs. Empty before the first publish."""
        return self.folder.read_json(MANIFEST)

    def _offered(self, store: Store, table: Table) -> DataFrame:
        """Return the rows available to the report, before chain and date filters are applied."""
        return store.read(table)

    @abstractmethod
    def _write(
        self,
        path: str,
        date: dt.date | None,
        hourly: DataFrame,
        daily: DataFrame,
        totals: DataFrame,
    ) -> None:
        """Write an edition from the filtered rollups."""

    def _read(self, table_name: str, schema: str) -> DataFrame:
        empty_df = create_parameter_df(self.spark, [], schema)
        if not (manifest := self.manifest()):
            return empty_df
        df = self.spark.read.schema(schema).parquet(
            self.folder.join(f"{manifest['edition']}/{table_name}")
        )
        return df.select(*empty_df.columns)


class Report(_EditionPublisher):
    """The dashboard for one date selection. An edition contains `panels/`, `headlines/` and JSON `records/`."""

    def points(self) -> DataFrame:
        """Return the data points of all panels. Empty before the first publish."""
        return self._read("panels", _POINT_SCHEMA)

    def headlines(self) -> DataFrame:
        """Return the headline metrics for each selection. Empty before the first publish."""
        return self._read("headlines", _HEADLINE_SCHEMA)

    def _write(
        self,
        path: str,
        date: dt.date | None,
        hourly: DataFrame,
        daily: DataFrame,
        totals: DataFrame,
    ) -> None:
        points = [
            _build_kpi_points(
                dashboard.kpi_by_date(daily) if date else dashboard.kpi_all_time(totals)
            ),
            _to_panel_points(dashboard.daily_grid(daily), _DAILY_PANELS),
            _to_panel_points(
                dashboard.hourly_series(hourly), {"hourly": "usage_count"}
            ),
            *_build_all_time_points(totals),
        ]
        panel_writer = (
            union_by_name(points)
            .drop("selection")
            .write.options(**NO_CHECKSUM_FILES)
            .partitionBy("panel")
        )
        writes = [
            partial(replace_table, panel_writer, f"{path}/panels"),
            partial(
                replace_table,
                dashboard.headlines(daily, totals).write,
                f"{path}/headlines",
            ),
        ]
        for table, df in zip(ROLLUPS, (hourly, daily, totals), strict=True):
            records = dashboard.sort_for_report(df)
            writes.append(
                partial(
                    write_json_records,
                    records,
                    f"{path}/records/{table.name}",
                    "overwrite",
                )
            )
        run_concurrently(self.spark, writes)


class DateViews(_EditionPublisher):
    """Precomputed dashboard views for each date, stored under `dates/` in a report folder.

    An edition is partitioned by chain and selection. Date-independent panels are stored under the selection 'all'.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, f"{location}/dates")

    def points(self) -> DataFrame:
        """Return the data points of all views. Filtering on `chain_id` and `selection` prunes to a single partition."""
        return self._read("views", _VIEW_SCHEMA)

    def _offered(self, store: Store, table: Table) -> DataFrame:
        """Read a table, limiting hourly rows to selectable dates: those on which any chain has daily rows."""
        df = store.read(table)
        return (
            df.join(store.read(DAILY).select("date").distinct(), "date", "semi")
            if table is HOURLY
            else df
        )

    def _write(
        self,
        path: str,
        date: dt.date | None,
        hourly: DataFrame,
        daily: DataFrame,
        totals: DataFrame,
    ) -> None:
        daily_with_total = with_group_total(daily, CHAIN_DAY_KEY, "usage_count")
        points = [
            _build_kpi_points(dashboard.kpi_by_date(daily)),
            _to_panel_points(
                daily_with_total.withColumn(
                    "share", unrounded_percentage("usage_count", "group_total")
                ),
                _DAILY_PANELS,
            ),
            _to_panel_points(
                dashboard.hourly_series_by_date(hourly), {"hourly": "usage_count"}
            ),
            *_build_all_time_points(totals),
        ]
        # Size partitions by row count: points compress so well that shuffle size understates a write task's sort memory.
        point_count = (
            dashboard.estimate_grid_size(hourly, CHAIN_DAY_KEY, ["hour"])
            + 2 * daily.count()
            + totals.count()
        )
        partitioned_points = repartition_by_range(
            union_by_name(points), [*_VIEW_KEYS, "label"], point_count
        )
        replace_table(
            create_prepartitioned_writer(partitioned_points, _VIEW_KEYS),
            f"{path}/views",
        )


def _build_all_time_points(totals: DataFrame) -> list[DataFrame]:
    return [
        _to_panel_points(
            dashboard.usage_distribution(totals), {"distribution": "share"}
        ),
        _to_panel_points(dashboard.top_venues(totals), {"top": "usage_count"}),
    ]


def _build_kpi_points(kpis: DataFrame) -> DataFrame:
    unpivoted_kpis = kpis.unpivot(
        kpis.drop(*dashboard.KPIS).columns, list(dashboard.KPIS), "kpi", "figure"
    )
    return _to_panel_points(unpivoted_kpis, {"kpi": "figure"}, label="kpi")


def _to_panel_points(
    df: DataFrame, panel_columns: Mapping[str, str], label: str = "dex_name"
) -> DataFrame:
    """Explode each row into one point per panel. `selection` is the row's date or 'all'; `bucket` defaults to it."""

    def build_point(panel: str, value_column: str) -> Column:
        return struct(
            lit(panel).alias("panel"), col(value_column).cast("double").alias("value")
        )

    selection = day_label("date") if "date" in df.columns else lit(ALL_TIME)
    return df.select(
        "chain_id",
        selection.alias("selection"),
        (col("bucket") if "bucket" in df.columns else selection).alias("bucket"),
        col(label).alias("label"),
        inline(array(*(build_point(*panel) for panel in panel_columns.items()))),
    )
