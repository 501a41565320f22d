"""Comparison keys for names, addresses and whole rows."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    translate,
    trim,
    unhex,
)


def venue_match_key(name: Column | str) -> Column:
    """Normalize a venue name by lowercasing ASCII letters and removing spaces, hyphens and underscores."""
    return translate(name, string.ascii_uppercase + " -_", string.ascii_lowercase)


def token_match_key(token: Column | str) -> Column:
    """Normalize a token address by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(token), string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, so rows can be compared without shuffling long requests.

    The values are prefixed with their lengths to distinguish nulls, empty strings and shifted column boundaries.
    """
    string_columns = [col(name).cast("string") for name in columns]
    lengths = [
        coalesce(octet_length(column), lit(-1)).cast("string")
        for column in string_columns
    ]
    return unhex(sha2(concat_ws(":", *lengths, *string_columns), 256))
