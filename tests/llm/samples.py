"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routelens.llm.queries import get_reference_sql
from routelens.plans.parameters import create_parameter_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "variant",
    "_own",
    "_OWN_doc",
    "id",
    "key",
    "row",
    "order",
    "count",
    "words",
    "root",
    "a.b",
)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows` and add the `CLASHING_COLUMNS`."""
    return create_parameter_df(spark, rows, schema).withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS}
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, dropping the `CLASHING_COLUMNS` after asserting that they are unchanged."""
    rows = df.toArrow().to_pylist()
    for row in rows:
        assert [row.pop(name) for name in CLASHING_COLUMNS] == list(CLASHING_COLUMNS)
    return rows


def random_text(rng: random.Random, num_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word insertions, deletions and substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def read_parquet_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_reference_sql(query_name: str, folder: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against a corpus folder."""
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{view}.parquet").create_view(view)
        return connection.sql(get_reference_sql(query_name)).to_arrow_table()
