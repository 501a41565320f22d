"""Preflight check of source availability before a load."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from routelens.days import ChainDay
from routelens.operators.source_audits import check_source_availability
from routelens.plans.parameters import count_by_chain_day
from routelens.plans.scratch import materialize

logger = logging.getLogger(__name__)


def check_source(listing: DataFrame, expected_days: Sequence[ChainDay]) -> DataFrame:
    """Return source availability per chain-day. Missing files may just be late, so they only log a warning."""
    availability = materialize(check_source_availability(listing, expected_days))
    for date, chain in count_by_chain_day(availability.filter("missing")):
        logger.warning("Chain %s has no source files for %s", chain, date)
    return availability
