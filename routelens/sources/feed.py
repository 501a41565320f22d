"""Parse, read and write the newline-delimited JSON swap feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, replace, when

from routelens.files import Folder
from routelens.functions.strict_json import parse_strict
from routelens.plans.columns import with_column_once
from routelens.plans.parameters import create_parameter_df
from routelens.plans.writing import create_rebalanced_writer
from routelens.schemas import CHAIN_DAY_KEY, UPSTREAM_FIELDS

# `request` is read as a string, so it can be either nested JSON or a JSON-encoded string.
RECORD_TYPE = f"struct<{', '.join(f'{field}: string' for field in UPSTREAM_FIELDS)}>"


def parse_feed_swaps(lines: DataFrame) -> DataFrame:
    """Replace the `line` column with the parsed swap columns, dropping lines that aren't a single JSON object."""
    return parse_and_validate_lines(lines).filter("accepted").drop("accepted", "line")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that `parse_feed_swaps` drops."""
    return parse_and_validate_lines(lines).filter("NOT accepted").select(*lines.columns)


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once into swap columns and an `accepted` flag, keeping the raw `line` only if rejected."""
    parsed = with_column_once(lines, "record", parse_strict("line", RECORD_TYPE))
    status_columns = {
        "accepted": isnotnull("record"),
        "line": when(isnull("record"), col("line")),
    }
    return (
        parsed.withColumns(status_columns)
        .select("*", "record.*")
        .drop("record")
        .withColumnsRenamed(UPSTREAM_FIELDS)
    )


def to_single_line(text: Column | str) -> Column:
    """Replace line feeds with tabs. JSON allows both in exactly the same places, so validity is unchanged."""
    return replace(text, lit("\n"), lit("\t")).alias("line")


def write_daily_feed(lines: DataFrame, path: str) -> None:
    """Write the raw lines as text files partitioned by chain and date, for consumers that don't need the hour."""
    create_rebalanced_writer(
        lines.select(*CHAIN_DAY_KEY, to_single_line("line")), CHAIN_DAY_KEY
    ).text(path, lineSep="\n")


def read_daily_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read swaps from files in the partition layout produced by `write_daily_feed`."""
    schema = "line string, chain_id string, date date"
    folder = Folder(spark, path)
    if folder.exists() and not folder.has_match("chain_id=*"):
        return parse_feed_swaps(create_parameter_df(spark, [], schema))
    return parse_feed_swaps(spark.read.schema(schema).text(path, lineSep="\n"))
