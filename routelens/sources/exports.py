"""Lossless CSV and JSON exports. Each export is a directory of part files whose names sort in row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ISO_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Escape quotes by doubling them, as other tools expect, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_ISO_FORMATS,
}

# Empty strings are written as "" and nulls as empty fields. Spark only distinguishes them on read if
# `nullValue` is a string that never occurs in the data; U+FFFF is reserved for such internal use.
_NULL_SENTINEL = "\uffffnull\uffff"

# Metadata columns that identify the file split a record was read from.
FILE_SPLIT_COLUMNS = ("file_name", "file_block_start")


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV with a header row in every file."""
    rows.write.mode(mode).options(**_CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by `write_csv`."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_DIALECT)
        .csv(path)
    )


def write_json_records(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line, with ISO 8601 dates and timestamps and explicit nulls."""
    rows.write.mode(mode).options(ignoreNullFields=False, **_ISO_FORMATS).json(path)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read back what `write_json_records` wrote, with the `FILE_STRETCH` columns that give the records' order."""
    records = spark.read.schema(schema).options(**_ISO_FORMATS).json(path)
    return records.select(
        "*", *(f"_metadata.{column}" for column in FILE_SPLIT_COLUMNS)
    )
