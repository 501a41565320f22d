"""The streaming jobs under late, repeated and replayed input. The bad feed lines are made up for the tests."""

import random
import shutil
from itertools import pairwise
from pathlib import Path

import pytest

from routelens.jobs.load import Loader
from routelens.operators.legs import SwapFilter
from routelens.plans.scratch import get_checkpoint_dir
from routelens.plans.writing import replace_partitions
from routelens.queries.streams import compact_stream_tables
from routelens.sources.dataset import Dataset
from routelens.sources.swap_tree import ParquetTree
from routelens.store import LOG, ROLLUPS, Store
from routelens.streaming.ingest import IncrementalIngest
from routelens.streaming.job import StreamJob
from routelens.streaming.landing import FeedLanding, SwapDeduplication
from routelens.streaming.replay import replay
from routelens.streaming.sessions import OrderSessions
from routelens.streaming.tables import BatchTable
from routelens.streaming.venues import NewVenueAlerts, RunningTotals, SlidingVenueUsage
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import (
    DAY1,
    DAY2,
    EXCLUDED,
    WORKED_EXAMPLE,
    Swap,
    parse_timestamp,
    make_request,
    swaps,
    table,
    make_linear_request,
)

FILTER = SwapFilter(["bsc", "eth"], EXCLUDED)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on one micro-batch. With `crash`, simulate a failure before the batch commits, then restart."""

    def run_batch(job, df, crash=False):
        input_dir = str(tmp_path / "inbox")
        df.write.parquet(input_dir, "append")
        job.run(spark.readStream.schema(df.schema).parquet(input_dir))
        if crash:
            delete_last_commit(job)
            job.run(spark.readStream.schema(df.schema).parquet(input_dir))

    return run_batch


def delete_last_commit(job):
    commits_dir = Path(job.folder.path, "progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_incremental_ingest_with_late_files_matches_batch_load(spark, tmp_path):
    source = ParquetTree(spark, tmp_path / "source")
    stream_store = Store(spark, tmp_path / "streamed").create()
    job = IncrementalIngest(spark, tmp_path / "job", stream_store, FILTER)
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    source.append(swaps(spark, WORKED_EXAMPLE[1:]))
    misplaced_file = next(tmp_path.glob("source/chain=eth/*/*/*.parquet"))
    shutil.copy(misplaced_file, misplaced_file.parent.parent)
    job.run(source.stream())
    source.append(swaps(spark, WORKED_EXAMPLE[:2]))
    job.run(source.stream())
    delete_last_commit(job)
    job.run(source.stream())
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before

    batch_store = Store(spark, tmp_path / "loaded").create()
    Loader(source, batch_store, FILTER.chains, EXCLUDED).backfill(DAY1, DAY2)
    for rollup in ROLLUPS:
        assert_tables_equal(
            stream_store.read(rollup).drop(rollup.stamp),
            batch_store.read(rollup).drop(rollup.stamp),
        )
    attempts_df = stream_store.read(LOG).groupBy("chain_id", "run_date").count()
    assert_rows_equal(
        attempts_df, [("bsc", DAY1, 3), ("bsc", DAY2, 1), ("eth", DAY1, 1)]
    )


def test_batch_updates_only_affected_hours_and_deduplicates_orders_across_compactions(
    spark, tmp_path, deliver
):
    job = IncrementalIngest(
        spark, tmp_path / "job", Store(spark, tmp_path / "store").create(), FILTER
    )
    deliver(job, swaps(spark, [Swap(), Swap(hour=1), Swap(hour=2, order_id="o2")]))
    job.compact()
    deliver(
        job,
        swaps(
            spark,
            [Swap(hour=1), Swap(hour=1, order_id="o2"), Swap(hour=1, order_id=None)],
        ),
    )
    additions_df = spark.read.parquet(
        f"{tmp_path}/job/additions/chain=bsc/day={DAY1}/batch=1"
    )
    assert_rows_equal(
        additions_df.select("hour", "usage_count", "unique_orders"),
        [(1, 3, 1), (None, 3, 0)],
    )

    job.compact()
    delete_last_commit(job)
    deliver(job, swaps(spark, []))
    hourly, daily, totals = (
        job.store.read(rollup).select("usage_count", "unique_orders")
        for rollup in ROLLUPS
    )
    assert_rows_equal(hourly, [(1, 1), (4, 2), (1, 1)])
    assert_rows_equal(daily.union(totals), [(6, 2)] * 2)


def test_small_batches_are_compacted_and_use_no_state_store(spark, tmp_path):
    job = SlidingVenueUsage(spark, tmp_path / "job", FILTER)
    input_dir = str(tmp_path / "inbox")
    job.compact_every = 4
    df = swaps(spark, [Swap(block_time="2024-01-01 10:00:00")] * 9)
    df.write.option("maxRecordsPerFile", 1).parquet(input_dir)
    job.run(
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    assert_rows_equal(job.windows().select("usage_count"), [(9,)] * 4)
    assert (
        len(list(tmp_path.glob("job/windows/**/*.parquet"))) == 2
        and not (tmp_path / "job/progress/state").exists()
    )
    [compaction] = job.compact()
    assert (compaction.folders_before, compaction.folders_after) == (3, 2)


def test_interrupted_compaction_preserves_table_contents(
    spark, tmp_path, deliver, monkeypatch
):
    job = OrderSessions(spark, tmp_path / "job")
    original_replace = BatchTable._replace
    for time in ("2024-01-01 23:40:00", "2024-01-01 23:50:00", "2024-01-02 00:10:00"):
        deliver(job, swaps(spark, [Swap(block_time=time)]))
    expected = [
        ("bsc", "o1", parse_timestamp("23:40"), parse_timestamp("2024-01-02 00:10"), 3)
    ]

    def fail_after_partial_replace(self, df, folder):
        if "_merged" in folder.path:
            return original_replace(self, df, folder)
        original_replace(self, df.filter("day(date) = 1"), folder)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(BatchTable, "_replace", fail_after_partial_replace)
        job.compact()
    assert_rows_equal(job.sessions(), expected)
    job.compact()
    assert_rows_equal(job.sessions(), expected)
    assert not list(tmp_path.glob("job/spans/*/*/batch=*"))


def test_compaction_shuffles_once(spark, tmp_path, deliver, monkeypatch):
    job = OrderSessions(spark, tmp_path / "job")
    shuffle_counts = []
    deliver(job, swaps(spark, [Swap(block_time="2024-01-01 10:00:00")]))

    def count_shuffles(writer, path):
        shuffle_counts.append(
            writer._df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        replace_partitions(writer, path)

    monkeypatch.setattr("routelens.streaming.tables.replace_partitions", count_shuffles)
    job.compact()
    assert shuffle_counts == [1, 0]
    assert_rows_equal(
        job.sessions(),
        [("bsc", "o1", parse_timestamp("10:00"), parse_timestamp("10:00"), 1)],
    )


def test_incomplete_compaction_output_does_not_overwrite_table(
    spark, tmp_path, deliver, monkeypatch
):
    job = OrderSessions(spark, tmp_path / "job")
    original_replace = BatchTable._replace
    deliver(
        job,
        swaps(
            spark,
            [
                Swap(order_id=order_id, block_time="2024-01-01 10:00:00")
                for order_id in ("o1", "o2")
            ],
        ),
    )
    monkeypatch.setattr(
        BatchTable,
        "_replace",
        lambda self, df, folder: original_replace(
            self, df.filter("order_id = 'o1'"), folder
        ),
    )
    with pytest.raises(RuntimeError, match="differ"):
        job.compact()
    assert_rows_equal(job.sessions().select("order_id"), [("o1",), ("o2",)])


def test_small_batch_deduplicates_orders_against_high_volume_day(
    spark, tmp_path, deliver
):
    job = IncrementalIngest(
        spark, tmp_path / "job", Store(spark, tmp_path / "store").create(), FILTER
    )
    deliver(
        job,
        swaps(
            spark,
            [Swap(date=DAY2), *(Swap(hour=5, order_id=f"o{i}") for i in range(20))],
        ),
    )
    late_swaps = [
        Swap(hour=5),
        Swap(hour=1),
        Swap(hour=1, order_id="new"),
        Swap(hour=5, order_id="new"),
        Swap(date=DAY2),
    ]
    deliver(job, swaps(spark, late_swaps))
    hourly, daily, _ = map(job.store.read, ROLLUPS)
    assert_rows_equal(
        hourly.select("hour", "usage_count", "unique_orders"),
        [(0, 2, 1), (1, 2, 2), (5, 22, 21)],
    )
    assert_rows_equal(
        daily.select("date", "usage_count", "unique_orders"),
        [(DAY1, 24, 21), (DAY2, 2, 1)],
    )


def test_compact_stream_tables_shares_one_replay_directory(spark, monkeypatch):
    class SingleSwapDataset(Dataset):
        chains, excluded_tokens = FILTER.chains, EXCLUDED

        def table(self, name):
            return swaps(spark, [Swap(file_id=1)])

    checkpoint_dir = Path(get_checkpoint_dir(spark))
    replay_dirs = set()
    existing_dirs = set(checkpoint_dir.glob("routelens-replay-*"))
    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda *_args: replay_dirs.update(checkpoint_dir.glob("routelens-replay-*")),
    )
    compact_stream_tables(spark, SingleSwapDataset(spark))
    assert len(replay_dirs - existing_dirs) == 1


def test_running_totals_are_idempotent_on_batch_replay(spark, tmp_path, deliver):
    initial_totals_df = table(
        spark,
        "stored_totals",
        [("bsc", "A", 1, 5, 1, None), ("sol", "S", 9, 9, 9, DAY2)],
    )
    job = RunningTotals(spark, tmp_path / "job", FILTER, initial_totals_df)
    deliver(job, swaps(spark, [Swap(date=DAY2, request=make_linear_request("B", "B"))]))
    deliver(
        job,
        swaps(spark, [Swap(request=make_request([[("A", None), ("B", 1)]]))]),
        crash=True,
    )
    expected = [
        ("bsc", "B", 3, 201, DAY1, 1),
        ("bsc", "A", 2, 5, DAY1, 2),
        ("sol", "S", 9, 9, DAY2, 1),
    ]
    assert_rows_equal(job.leaderboard(), expected)


def test_late_swaps_update_old_windows(spark, tmp_path, deliver):
    job = SlidingVenueUsage(spark, tmp_path / "job", FILTER)
    times = ["2024-01-01 10:00:00", "2024-03-01 00:00:00", "pending"]
    deliver(job, swaps(spark, [Swap(block_time=time) for time in times]))
    deliver(job, swaps(spark, [Swap(block_time="2024-01-01 09:59:59.9")]), crash=True)
    leg_counts = {"09:00": 1, "09:15": 2, "09:30": 2, "09:45": 2, "10:00": 1}
    expected = [
        ("bsc", parse_timestamp(start), "A", count, 100 * count)
        for start, count in leg_counts.items()
    ]
    assert_rows_equal(job.windows().filter("month(window_start) = 1"), expected)
    assert job.windows().count() == 9


def test_each_new_venue_alerts_once_in_its_first_batch(spark, tmp_path, deliver):
    job = NewVenueAlerts(
        spark,
        tmp_path / "job",
        FILTER,
        table(spark, "stored_totals", [("bsc", "A", 1, 1, 1)]),
    )
    deliver(
        job,
        swaps(spark, [Swap(date=DAY2, hour=3, request=make_linear_request("A", "a"))]),
    )
    deliver(
        job,
        swaps(spark, [Swap(hour=10, request=make_linear_request("a")), Swap("eth")]),
        crash=True,
    )
    assert_rows_equal(
        job.alerts().select("chain_id", "dex_name", "batch_id"),
        [("bsc", "a", 0), ("eth", "A", 1)],
    )
    assert_rows_equal(
        job.new_venues(),
        [("bsc", "a", "2024-01-01 10:00", 2), ("eth", "A", "2024-01-01 00:00", 1)],
    )


def test_deduplicates_swaps_across_restarts(spark, tmp_path, deliver):
    null_swap = Swap(order_id=None, input_token=None, request=None, block_time=None)
    distinct_swaps = [
        Swap(),
        null_swap,
        Swap(date=DAY2),
        null_swap._replace(order_id=""),
        Swap(order_id="O1"),
    ]
    for rows, crash in (
        (distinct_swaps[:2] * 3, False),
        (distinct_swaps[2:3], False),
        (distinct_swaps, True),
    ):
        job = SwapDeduplication(spark, tmp_path / "job")
        deliver(
            job,
            swaps(
                spark,
                [row._replace(file_id=file_id) for file_id, row in enumerate(rows)],
            ),
            crash,
        )
    assert_rows_equal(job.swaps(), [row[:-1] for row in distinct_swaps])


def test_late_swap_merges_sessions(spark, tmp_path, deliver):
    def make_swaps_at(*times):
        return swaps(spark, [Swap(block_time=f"2024-01-01 {time}") for time in times])

    job = OrderSessions(spark, tmp_path / "job")
    deliver(job, make_swaps_at("10:00:00", "11:00:00", "11:30:00.000001"))
    assert job.sessions().count() == 3
    deliver(job, make_swaps_at("unreadable"))
    deliver(job, make_swaps_at("10:30:00", "10:30:00"), crash=True)
    last_time = parse_timestamp("11:30:00.000001")
    assert_rows_equal(
        job.sessions(),
        [
            ("bsc", "o1", parse_timestamp("10:00"), parse_timestamp("11:00"), 4),
            ("bsc", "o1", last_time, last_time, 1),
        ],
    )


def test_sessions_do_not_depend_on_arrival_order(spark, tmp_path):
    rng = random.Random(5)
    rows = [Swap(order_id=None)]
    expected = []
    for order_id in ("bot", "", "o"):
        times = sorted(
            parse_timestamp(f"{rng.randrange(24):02}:{rng.randrange(0, 60, 5):02}")
            for _ in range(60)
        )
        rows += [
            Swap(order_id=order_id, block_time=str(time), file_id=rng.randrange(100))
            for time in times
        ]
        session_boundaries = [
            index
            for index, (a, b) in enumerate(pairwise(times), 1)
            if (b - a).total_seconds() > 1800
        ]
        for start, end in pairwise([0, *session_boundaries, len(times)]):
            expected.append(
                ("bsc", order_id, times[start], times[end - 1], end - start)
            )
    job = OrderSessions(spark, tmp_path / "job")
    replay(job, swaps(spark, rows), "file_id", deliveries=4)
    assert_rows_equal(job.sessions(), expected)


def test_landed_feed_can_be_read_as_streaming_source(spark, tmp_path, deliver):
    landing_job = FeedLanding(spark, tmp_path / "landing")
    dedup_job = SwapDeduplication(spark, tmp_path / "follower")
    for line_id, order_id in enumerate(["o1", "o2"]):
        deliver(
            landing_job,
            table(
                spark,
                "swap_feed",
                [(line_id, "bsc", DAY1, 4, f'{{"orderId":"{order_id}"}}')],
            ),
        )
        dedup_job.run(landing_job.tree.stream())
    assert_rows_equal(
        dedup_job.swaps().select("chain_id", "hour", "order_id"),
        [("bsc", 4, "o1"), ("bsc", 4, "o2")],
    )


def test_stream_started_on_empty_directory_processes_new_files(spark, tmp_path):
    (tmp_path / "source").mkdir()
    source = ParquetTree(spark, tmp_path / "source")
    job = SwapDeduplication(spark, tmp_path / "job")
    query = job.start(source.stream(), interval="1 second")
    try:
        source.append(swaps(spark, [Swap()]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.swaps(), [Swap()[:-1]])


def test_landing_writes_each_line_exactly_once_and_ignores_uncommitted_files(
    spark, tmp_path, deliver
):
    def make_feed_df(first_id, *lines):
        rows = [
            (line_id, "bsc", DAY1, 4, line)
            for line_id, line in enumerate(lines, first_id)
        ]
        return table(spark, "swap_feed", rows)

    job = FeedLanding(spark, tmp_path / "job")
    deliver(job, make_feed_df(1, '{"orderId":"o1","request":{}}', ""))
    deliver(
        job,
        make_feed_df(3, '{"orderId":"o1"}', '{"orderId":"o1"}', '{"ord'),
        crash=True,
    )
    landed_file = next(
        tmp_path.glob(
            "job/lines/outcome=landed/chain=bsc/date=2024-01-01/hour=4/*.parquet"
        )
    )
    shutil.copy(landed_file, landed_file.with_name("left-by-a-lost-executor.parquet"))
    assert_rows_equal(job.summary(), [("bsc", DAY1, 3, 2, 1, 1)])
    assert_rows_equal(
        job.quarantine().select("line_id", "line"), [(2, ""), (5, '{"ord')]
    )
    assert (
        job.tree.read(["bsc"], [DAY1]).count(),
        job.tree.read(["bsc"], [DAY2]).count(),
    ) == (3, 0)
