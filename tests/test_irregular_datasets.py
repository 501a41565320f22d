"""Query tests on valid but unusual datasets: an empty one and a synthetic one full of corner cases."""

import datetime as dt
import json
import random

import pytest

from routelens.queries.catalog import get_all_queries, load_sql_definition
from tests.samples import Swap, make_request, make_request_with_dexes, write_dataset

CHAINS = ["bsc", "bsc", "bsc", "eth", "sol", "BSC", "zenq", "a/b 7%"]
VENUES = [
    "A",
    "a",
    " A",
    "A_",
    "",
    "x,y",
    "line\nbreak",
    "back\\slash",
    "🪶",
    "Ａ",
    "all",
]
TOKENS = ["T1", "T2", "t1", "T1 ", "", "🪶", None]
WEIGHTS = [100, 50, "50", 0, -5, 0.5, None, "x", 2**31 - 1, 2**31]
RAW_DAYS = [dt.date(2025, 3, day) for day in (2, 3, 9, 10, 13, 16, 17)]
STORED_DAYS = [
    dt.date(2025, 2, day) for day in (1, 2, 3, 5, 8, 9, 13, 14, 15, 25)
] + RAW_DAYS[-2:]

# Skip queries that run a full store or stream; cheaper tests cover their corner cases.
LOAD_QUERIES = {
    "init_store",
    "store_health_check",
    "initial_backfill",
    "range_backfill",
    "onboard_chain",
    "raw_to_dashboard",
}
FAST_QUERIES = [
    name
    for name in get_all_queries()
    if name not in LOAD_QUERIES and "stream" not in name
]

# On an empty store, these queries either raise or return a summary row.
QUERIES_REQUIRING_ROWS = {"dashboard_report", "dashboard_date_views", "store_coverage"}


def _random_swap(rng: random.Random) -> Swap:
    def random_list(factory):
        return [factory() for _ in range(rng.choice([0, 1, 1, 2, 2, 3]))]

    def random_entry():
        return rng.choice([*VENUES, '"A"', 7, None]), rng.choice(WEIGHTS)

    day = rng.choice(RAW_DAYS)
    hour = rng.choice([0, 23])
    block_time = f"{day} {hour:02}:{rng.choice([0, 15, 45]):02}:00"
    valid_request = make_request(
        *random_list(lambda: random_list(lambda: random_list(random_entry)))
    )
    return Swap(
        rng.choice(CHAINS),
        day,
        hour,
        rng.choice(["o1", "O1", "o2", "", None]),
        rng.choice(TOKENS),
        rng.choice(TOKENS),
        rng.choice(
            [
                *[valid_request] * 12,
                None,
                "",
                "null",
                valid_request[:-2],
                make_request_with_dexes('{"k":{"dex":"A"}}'),
            ]
        ),
        rng.choice(
            [
                block_time,
                block_time,
                f" {block_time}.5Z",
                f"{block_time}-03:30",
                None,
                "soon",
            ]
        ),
        rng.randrange(30),
    )


def _random_usage(rng: random.Random) -> tuple:
    return (
        rng.choice([0, 0, 1, 1, 25, 10**12]),
        rng.choice([0, -3, 100]),
        rng.randrange(3),
    )


@pytest.fixture(scope="module")
def corner_cases(spark, tmp_path_factory):
    rng = random.Random(6)

    def random_timestamp():
        return dt.datetime(2025, 3, rng.randint(3, 18), 9, 0, 0, rng.choice([0, 1]))

    swaps = [_random_swap(rng) for _ in range(600)]
    feed_swaps = [*swaps[:40], *swaps[:10], *(_random_swap(rng) for _ in range(40))]
    fields = ("orderId", "inputToken", "outputToken", "request", "BlockTime")
    lines = [
        (*swap[:3], json.dumps(dict(zip(fields, swap[3:8], strict=True))))
        for swap in feed_swaps
    ]
    paths = [
        f"chain={swap.chain_id}/date={swap.date}/hour={swap.hour}/part.parquet"
        for swap in swaps[:25]
    ]
    venue_keys = [(chain, venue) for chain in sorted(set(CHAINS)) for venue in VENUES]
    daily_keys = [
        (chain, day, venue)
        for chain, venue in venue_keys
        for day in STORED_DAYS
        if chain in ("bsc", "a/b 7%")
    ]
    hourly_keys = [
        (chain, day, hour, venue)
        for chain, day, venue in daily_keys
        for hour in (0, 23)
    ]
    outcomes = [
        ("success", 9),
        ("success", 0),
        ("success", None),
        ("failed", 0),
        ("SUCCESS", 9),
    ]
    attempts = [
        (*swap[:2], random_timestamp(), None, *rng.choice(outcomes))
        for swap in swaps[:40]
    ]
    tables = {
        "swaps": swaps + swaps[:60],
        "swap_feed": [
            (i, *line) for i, line in enumerate([*lines, ("bsc", RAW_DAYS[0], 0, "")])
        ],
        "source_files": [
            (i, path, 0, random_timestamp()) for i, path in enumerate(paths)
        ],
        "stored_hourly": [
            (*key, *_random_usage(rng)) for key in hourly_keys if rng.random() < 0.5
        ],
        "stored_daily": [
            (*key, *_random_usage(rng), random_timestamp())
            for key in daily_keys
            if rng.random() < 0.4
        ],
        "stored_totals": [
            ("idle", "A", 0, 0, 0),
            *((*key, *_random_usage(rng)) for key in rng.sample(venue_keys, 30)),
        ],
        "run_log": [(3 * i, *attempt) for i, attempt in enumerate(attempts)],
        "chain_config": [("bsc",), ("eth",), ("bsc",), ("a/b 7%",), ("idle",)],
    }
    return write_dataset(spark, tmp_path_factory.mktemp("corner-cases"), tables)


@pytest.fixture(scope="module")
def without_rows(spark, tmp_path_factory):
    return write_dataset(spark, tmp_path_factory.mktemp("without-rows"), {})


@pytest.mark.parametrize(
    "name", [name for name in FAST_QUERIES if name not in QUERIES_REQUIRING_ROWS]
)
def test_empty_input_returns_no_rows(request, query_result, without_rows, name):
    assert query_result(request.node, without_rows).num_rows == 0
