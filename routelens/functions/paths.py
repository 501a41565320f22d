"""Column expressions for validating source file paths and extracting their partition values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from routelens.sources.partitions import HIVE_DEFAULT_PARTITION


def is_data_file(path: Column, extensions: Sequence[str] = ("parquet",)) -> Column:
    """Check whether a root-relative path is a swap data file directly inside an hour partition with a valid date."""
    path_pattern = rf"^chain=[^/]*/date=\d{{4}}-\d\d-\d\d/hour=\d\d?/[^/]*\.({'|'.join(extensions)})\z"
    return path.rlike(path_pattern) & parse_partition_values(path)["date"].isNotNull()


def parse_partition_values(path: Column) -> dict[str, Column]:
    """Extract the `chain`, `date` and `hour` partition values from a data file path, without decoding the chain."""

    def extract_value(level: int, key: str) -> Column:
        return substr(
            substring_index(substring_index(path, "/", level), "/", -1),
            lit(len(key) + 2),
        )

    partition_levels = enumerate(
        {"chain": "string", "date": "date", "hour": "int"}.items(), 1
    )
    return {
        key: extract_value(level, key).try_cast(data_type)
        for level, (key, data_type) in partition_levels
    }


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded string, or return it unchanged if it contains an invalid escape."""
    return coalesce(
        try_url_decode(when(text.contains("%"), replace(text, lit("+"), lit("%2B")))),
        text,
    )


def decode_uri_chain(encoded_chain: Column) -> Column:
    """Decode a chain id from a file URI, where it is encoded twice: by Spark's partition escaping and by the URI."""
    return when(
        encoded_chain.contains("%"), percent_decode(percent_decode(encoded_chain))
    ).otherwise(replace(encoded_chain, lit(HIVE_DEFAULT_PARTITION)))
