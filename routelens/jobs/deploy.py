"""Run the initial deployment in one step."""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from routelens.jobs.load import INITIAL_DAYS, Loader, LoadResult
from routelens.jobs.report import Report

logger = logging.getLogger(__name__)


class DeploymentResult(NamedTuple):
    """The load result and the error raised while publishing the report, if any."""

    load: LoadResult
    report_error: Exception | None


def deploy(
    loader: Loader, report: Report, as_of: dt.date, days: int = INITIAL_DAYS
) -> DeploymentResult:
    """Create the store, load recent days and publish the report. A report failure does not roll back the load."""
    loader.store.create()
    load_result = loader.start(as_of, mode="init", days=days)
    try:
        report.publish(loader.store, loader.chains)
    except Exception as error:
        logger.exception("The load has ended, but the report could not be published")
        return DeploymentResult(load_result, error)
    return DeploymentResult(load_result, None)
