"""Builders for small inputs. All swaps, tokens and venues here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routelens.plans.parameters import create_parameter_df
from routelens.schemas import DATASET_TABLES

DAY1, DAY2, DAY3 = (dt.date(2024, 1, day) for day in (1, 2, 3))


def parse_timestamp(text: str) -> dt.datetime:
    """Parse a naive UTC timestamp, matching what `tests.comparing` returns. The date defaults to `DAY1`."""
    return dt.datetime.fromisoformat(text if "-" in text else f"{DAY1} {text}")


def make_request(*plans: Sequence[Sequence[tuple]]) -> str:
    """Build request JSON from route plans. Each plan is a list of hops, and each hop a list of (venue, weight) pairs."""
    route_plans = [
        {
            "subRouters": [
                {"dexes": [{"dex": dex, "weight": weight} for dex, weight in hop]}
                for hop in plan
            ]
        }
        for plan in plans
    ]
    return json.dumps({"swapInfo": {"routePlans": route_plans}})


def make_linear_request(*venues: str) -> str:
    """Build a request with a single route plan and one venue per hop."""
    return make_request([[(venue, 100)] for venue in venues])


def make_request_with_dexes(dexes_json: str) -> str:
    """Build a request whose only `dexes` collection is the given raw JSON."""
    return '{"swapInfo":{"routePlans":[{"subRouters":[{"dexes":' + dexes_json + "}]}]}}"


class Swap(NamedTuple):
    chain_id: str = "bsc"
    date: dt.date = DAY1
    hour: int = 0
    order_id: str | None = "o1"
    input_token: str | None = "T1"
    output_token: str | None = "T2"
    request: str | None = make_linear_request("A")
    block_time: str | None = "2024-01-01 00:00:00"
    file_id: int = 1


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame for the named dataset table. Omitted trailing columns are filled with nulls."""
    schema = DATASET_TABLES[name].replace("chain string", "chain_id string")
    num_columns = schema.count(",") + 1
    return create_parameter_df(
        spark, [(*row, *[None] * (num_columns - len(row))) for row in rows], schema
    )


def write_dataset(
    spark: SparkSession, dataset_dir: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write each dataset table to `dataset_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in DATASET_TABLES.items():
        df = table(spark, name, tables.get(name, [])).toDF(
            *StructType.fromDDL(schema).names
        )
        pq.write_table(df.toArrow(), dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


def swaps(spark: SparkSession, rows: Iterable[Swap]) -> DataFrame:
    return table(spark, "swaps", rows)


def make_daily_rollup(
    spark: SparkSession,
    usage_by_venue: dict[str, Sequence[int | None]],
    start_date: dt.date = DAY1,
) -> DataFrame:
    """Build one chain's daily rollup from per-venue usage counts on consecutive days. A None count omits the row."""
    rows = [
        ("bsc", start_date + dt.timedelta(days=offset), venue, count, 0, 0)
        for venue, counts in usage_by_venue.items()
        for offset, count in enumerate(counts)
        if count is not None
    ]
    return table(spark, "stored_daily", rows)


EXCLUDED = ["T0"]

# Ten swaps whose expected rollups are computed by hand in the tests.
WORKED_EXAMPLE = [
    Swap(request=make_request([[("A", 60), ("B", 40)], [("A", 100)]])),
    Swap(hour=1),
    Swap(hour=1, order_id="o2", request=make_request([[("B", 100)]], [[("C", 100)]])),
    Swap(hour=1, order_id=None),
    Swap(hour=2, order_id="o3", input_token="T0"),
    Swap(hour=2, order_id="o4", output_token=None),
    Swap(hour=2, order_id="o5", request=None),
    Swap(hour=2, order_id="o6", request=make_request()),
    Swap(date=DAY2, input_token="t0"),
    Swap(chain_id="eth", order_id="o7"),
]
