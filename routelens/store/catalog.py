"""Register the store's tables in the Spark catalog so SQL sessions can query them by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from routelens.store.store import Store
from routelens.store.tables import TABLES


def register_tables(spark: SparkSession, location: str, namespace: str) -> None:
    """Register the four tables as external tables, e.g. NAMESPACE.dex_usage_daily. Existing entries are unchanged.

    New sessions see all completed loads. A session that read a table before a load must run REFRESH TABLE.
    """
    store = Store(spark, location)
    store.require()
    # Disable metastore partition management, which would miss partitions added by later loads.
    session = spark.newSession()
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    session.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}")
    for table in TABLES:
        partitioning = (
            f"PARTITIONED BY ({', '.join(table.partitions)})"
            if table.partitions
            else ""
        )
        path = (
            store.folder.qualified(table.name).replace("\\", "\\\\").replace("'", "\\'")
        )
        name = f"{_quote_identifier(namespace)}.{table.sql_name}"
        session.sql(
            f"CREATE TABLE IF NOT EXISTS {name}({table.schema}) USING parquet {partitioning} LOCATION '{path}'"
        )


def unregister_tables(spark: SparkSession, namespace: str) -> None:
    """Remove the tables from the catalog. Only external tables are dropped, so no data is deleted."""
    for table in TABLES:
        name = f"{_quote_identifier(namespace)}.{table.sql_name}"
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType == "EXTERNAL"
        ):
            spark.sql(f"DROP TABLE {name}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
