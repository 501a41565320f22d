"""Replay a stored table through a streaming job, for testing or backtesting."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from routelens.files import NO_CHECKSUM_FILES
from routelens.plans.concurrency import run_concurrently
from routelens.plans.scratch import create_scratch_folder
from routelens.plans.writing import COMPRESSION_OPTIONS
from routelens.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3

_MIN_ROWS_PER_FILE = 500


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_col: str,
    deliveries: int = DEFAULT_DELIVERIES,
    midway: Callable[[], object] | None = None,
) -> None:
    """Deliver all rows to the job as files, in order of the non-null numeric column `arrival_col`.

    The job is stopped after each delivery and restarted for the next, simulating scheduled runs.
    The `midway` callback is invoked between runs, after half of the deliveries.
    """
    replay_concurrently([job], df, arrival_col, deliveries, midway)


def replay_concurrently(
    jobs: Sequence[StreamJob],
    df: DataFrame,
    arrival_col: str,
    deliveries: int = DEFAULT_DELIVERIES,
    midway: Callable[[], object] | None = None,
) -> None:
    """Like `replay`, but run several jobs concurrently against one shared copy of the input."""
    spark = df.sparkSession
    fractions = [index / deliveries for index in range(deliveries)]
    row_count, quantiles = df.agg(
        count("*"), percentile_approx(arrival_col, fractions)
    ).first()
    ranges = list(pairwise([None, *sorted(set((quantiles or [])[1:])), None]))
    rows_per_file = max(
        _MIN_ROWS_PER_FILE,
        math.ceil(row_count / deliveries / spark.sparkContext.defaultParallelism),
    )

    with create_scratch_folder(spark, "replay") as folder:

        def stage_delivery(index: int, start: int | None, end: int | None) -> None:
            delivery_df = df if start is None else df.filter(col(arrival_col) >= start)
            delivery_df = (
                delivery_df
                if end is None
                else delivery_df.filter(col(arrival_col) < end)
            )
            writer = delivery_df.write.options(
                maxRecordsPerFile=rows_per_file,
                **NO_CHECKSUM_FILES,
                **COMPRESSION_OPTIONS,
            )
            writer.parquet(folder.join(f"packed/{index}"))

        def run_job(job: StreamJob) -> None:
            job.run(spark.readStream.schema(df.schema).parquet(folder.join("inbox/*")))

        run_concurrently(
            spark,
            [
                partial(stage_delivery, index, *bounds)
                for index, bounds in enumerate(ranges)
            ],
        )
        folder.make("inbox")
        for index in range(len(ranges)):
            if midway and index == len(ranges) // 2:
                midway()
            folder.move(f"packed/{index}", f"inbox/{index}")
            run_concurrently(spark, [partial(run_job, job) for job in jobs])
