"""Percentage expressions. Both return null when the denominator is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide


def unrounded_percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage as an unrounded double."""
    return try_divide(numerator, denominator) * 100


def percentage(numerator: str, denominator: str) -> Column:
    """Return the percentage rounded half up to two places. Decimal arithmetic avoids floating-point error on ties."""
    return F.round(
        try_divide(col(numerator).cast("decimal(19,0)") * 100, denominator), 2
    ).cast("double")
