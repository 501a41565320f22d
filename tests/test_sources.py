"""Source trees, the feed and exports. The broken files and lines here are made up for the tests."""

import csv
import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routelens.days import ChainDay
from routelens.operators.source_audits import get_data_files
from routelens.plans.groups import with_presorted_row_number
from routelens.sources import exports
from routelens.sources.feed import (
    parse_feed_swaps,
    read_daily_feed,
    get_rejected_lines,
    write_daily_feed,
)
from routelens.sources.swap_tree import JsonTree, ParquetTree, union_sources
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import (
    DAY1,
    DAY2,
    DAY3,
    WORKED_EXAMPLE,
    Swap,
    parse_timestamp,
    swaps,
    table,
    make_linear_request,
)

EDGE_CASE_NAMES = [
    "",
    " ",
    " a ",
    'a "b" c',
    '"',
    '""',
    "a,b",
    "a\\b\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#x",
    "null",
    "霧🪶",
]


@pytest.fixture
def tree(spark, tmp_path):
    tree = ParquetTree(spark, tmp_path)
    tree.append(swaps(spark, WORKED_EXAMPLE))
    return tree


def test_parquet_tree_round_trip(spark, tmp_path):
    rows = [
        *WORKED_EXAMPLE,
        Swap(),
        Swap(),
        *(Swap(chain_id=chain) for chain in ("007", "a b", "a/b=c", "x*", "50%")),
    ]
    rows += [Swap(chain_id=chain) for chain in ("", "a+b%2B")]
    tree = ParquetTree(spark, tmp_path)
    tree.append(swaps(spark, rows))
    assert_rows_equal(tree.read(), rows)
    assert_rows_equal(tree.read(["x*"]), [Swap(chain_id="x*")])


def test_reads_upstream_files_with_zero_padded_hour_partitions(spark, tmp_path):
    partition_dir = tmp_path / "chain=sol/date=2024-01-01/hour=05"
    partition_dir.mkdir(parents=True)
    upstream_data = {
        "orderId": ["o1"],
        "inputToken": ["T1"],
        "outputToken": ["T2"],
        "request": [make_linear_request("A")],
        "gas": [1],
    }
    pq.write_table(pa.table(upstream_data), partition_dir / "swaps.parquet")
    tree = ParquetTree(spark, tmp_path)
    [file_info] = tree.listing().collect()
    assert file_info["path"] == "chain=sol/date=2024-01-01/hour=05/swaps.parquet"
    assert_rows_equal(
        tree.read(),
        [Swap("sol", hour=5, block_time=None, file_id=file_info["file_id"])],
    )


def test_read_chain_days_prunes_partitions(tree):
    selected_df = tree.read_chain_days(
        [ChainDay(DAY2, "bsc"), ChainDay(DAY1, "eth"), ChainDay(DAY3, "sol")]
    )
    partitions = {"/".join(path.split("/")[-4:-2]) for path in selected_df.inputFiles()}
    assert partitions == {"chain=bsc/date=2024-01-02", "chain=eth/date=2024-01-01"}


def test_read_between_includes_full_start_and_end_days(tree):
    assert tree.read_between(
        "2024-01-01 23:00:00", "2024-01-02 00:00:00"
    ).count() == len(WORKED_EXAMPLE)
    assert_rows_equal(
        tree.read_between("2024-02-01 00:00:00", "2024-02-02 00:00:00"), []
    )


@pytest.mark.parametrize(
    "begin", ["2024-01-01 00:00:01", "2024-01-01", "2023-13-01 00:00:00", "yesterday"]
)
def test_read_between_rejects_invalid_ranges(spark, tmp_path, begin):
    with pytest.raises(ValueError):
        ParquetTree(spark, tmp_path).read_between(begin, "2024-01-01 00:00:00")


def test_read_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ParquetTree(spark, tmp_path / "absent").read(["bsc"])


def test_ignores_misplaced_and_non_data_files(tree, tmp_path):
    date_dir = tmp_path / "chain=bsc/date=2024-01-01"
    data_file = next(date_dir.glob("hour=0/*.parquet"))
    shutil.copy(data_file, date_dir / "misplaced.parquet")
    for name in ("unfinished.parquet.tmp", "_done", ".swaps.parquet.crc"):
        (date_dir / "hour=0" / name).write_text("not data")
    for invalid_dir in (
        "hour=0/old",
        "hour=0/copy=1",
        "backup",
        "hour=all",
        "old/chain=bsc/date=2024-01-01/hour=0",
    ):
        (date_dir / invalid_dir).mkdir(parents=True)
        shutil.copy(data_file, date_dir / invalid_dir / "copy.parquet")
        (date_dir / invalid_dir / "broken.parquet").write_text("not data")
    assert_rows_equal(tree.read(), WORKED_EXAMPLE)
    stream_writer = (
        tree.stream()
        .writeStream.format("memory")
        .queryName("streamed")
        .trigger(availableNow=True)
    )
    stream_writer.option(
        "checkpointLocation", f"{tmp_path}/_progress"
    ).start().awaitTermination()
    assert_rows_equal(tree.spark.table("streamed"), WORKED_EXAMPLE)
    assert get_data_files(tree.listing()).count() == 5


@pytest.mark.parametrize("kind", [ParquetTree, JsonTree])
def test_partition_with_only_temp_files_returns_no_rows(spark, tmp_path, kind):
    partition_dir = tmp_path / "chain=bsc/date=2024-01-01/hour=0"
    partition_dir.mkdir(parents=True)
    (partition_dir / "swaps.tmp").write_text("not data")
    assert_rows_equal(kind(spark, tmp_path).read(), [])


def test_type_overrides_apply_from_effective_date_and_cast_to_string(
    spark, settings, tmp_path
):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    block_times = pa.array(
        [parse_timestamp("2024-01-02 03:04:05.678")], pa.timestamp("us", "UTC")
    )
    for day, fields in {
        DAY1: {"orderId": ["o1"]},
        DAY2: {"orderId": [2**62], "BlockTime": block_times},
    }.items():
        (partition_dir := tmp_path / f"chain=bsc/date={day}/hour=0").mkdir(parents=True)
        pq.write_table(pa.table(fields), partition_dir / "swaps.parquet")
    tree = ParquetTree(
        spark, tmp_path, {DAY2: {"orderId": "bigint", "BlockTime": "timestamp"}}
    )
    assert_rows_equal(
        tree.read().select("order_id", "block_time"),
        [("o1", None), (str(2**62), "2024-01-02 03:04:05.678")],
    )


def test_embedded_newlines_do_not_drop_or_create_records(spark, tmp_path):
    lines = [
        '{"orderId":\n"kept"}',
        'junk\n{"orderId":"piece"}',
        '{"orderId":"bro\nken"}',
    ]
    write_daily_feed(
        table(spark, "swap_feed", [(0, "bsc", DAY1, 0, line) for line in lines]),
        f"{tmp_path}/feed",
    )
    assert_rows_equal(
        read_daily_feed(spark, f"{tmp_path}/feed").select("order_id"), [("kept",)]
    )


def test_view_is_queryable_with_sql(spark, tree):
    tree.create_view("eth_swaps", ["eth"])
    assert_rows_equal(spark.sql("SELECT order_id FROM eth_swaps"), [("o7",)])


def test_feed_parses_valid_lines_and_rejects_invalid_lines(spark):
    valid_lines = [
        '{"request":{"a":[1]},"extra":1,"orderId":12345678901234567890123}',
        '{"orderId":"\\u00e9","request":"{\\"a\\": 1}","BlockTime":null,"inputtoken":"x"}',
        "{}",
    ]
    invalid_lines = [
        "",
        " ",
        "null",
        '"keep-alive"',
        "[{}]",
        '{"orderId":"o',
        "{} {}",
        "{'orderId':'o'}",
    ]
    invalid_lines.append('{"orderId":"x"}],"y":[1')
    feed_df = table(
        spark,
        "swap_feed",
        [
            (i, "bsc", DAY1, 0, line)
            for i, line in enumerate(valid_lines + invalid_lines)
        ],
    )
    assert_rows_equal(
        parse_feed_swaps(feed_df).select(
            "line_id", "order_id", "input_token", "request"
        ),
        [
            (0, "12345678901234567890123", None, '{"a":[1]}'),
            (1, "é", None, '{"a": 1}'),
            (2, None, None, None),
        ],
    )
    assert_rows_equal(
        get_rejected_lines(feed_df).select("line"), [(line,) for line in invalid_lines]
    )


def test_union_preserves_duplicates_across_formats(spark, tmp_path):
    partition_dir = tmp_path / "chain=bsc/date=2024-01-01/hour=0"
    partition_dir.mkdir(parents=True)
    (partition_dir / "feed.ndjson").write_bytes(
        b'{"orderId":"o1"}\r\n{"orderId\n{"orderId":"o1"}'
    )
    combined_df = union_sources(
        {"parquet": swaps(spark, [Swap()]), "feed": JsonTree(spark, tmp_path).read()}
    )
    assert_rows_equal(
        combined_df.select("source", "date", "order_id"),
        [("parquet", DAY1, "o1"), *[("feed", DAY1, "o1")] * 2],
    )
    with pytest.raises(ValueError):
        union_sources({})


@pytest.fixture
def odd_daily(spark):
    timestamps = [None, parse_timestamp("10:00:00.000123")]
    rows = [
        ("bsc", DAY1, name, i, -1, 0, timestamps[i % 2])
        for i, name in enumerate([*EDGE_CASE_NAMES, None])
    ]
    return table(spark, "stored_daily", rows)


def test_csv_round_trips_with_spark_and_stdlib_readers(spark, odd_daily, tmp_path):
    exports.write_csv(odd_daily, f"{tmp_path}/csv")
    assert_tables_equal(
        exports.read_csv(spark, f"{tmp_path}/csv", odd_daily.schema), odd_daily
    )
    names = []
    for path in sorted(tmp_path.glob("csv/*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            names += [record["dex_name"] for record in csv.DictReader(csv_file)]
    assert names == [*EDGE_CASE_NAMES, ""]


def test_json_round_trips_and_writes_explicit_nulls(spark, odd_daily, tmp_path):
    exports.write_json_records(odd_daily, f"{tmp_path}/json")
    actual_df = exports.read_json_records(spark, f"{tmp_path}/json", odd_daily.schema)
    assert_tables_equal(actual_df.drop(*exports.FILE_SPLIT_COLUMNS), odd_daily)
    files = sorted(tmp_path.glob("json/*.json"))
    records = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert [(record["date"], record["created_at"]) for record in records[:2]] == [
        ("2024-01-01", None),
        ("2024-01-01", "2024-01-01T10:00:00.000123Z"),
    ]


def test_record_order_is_preserved_across_files_and_splits(spark, settings, tmp_path):
    exports.write_json_records(
        spark.range(1, 3001, numPartitions=3), f"{tmp_path}/json"
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records_df = exports.read_json_records(
        spark, f"{tmp_path}/json", "id bigint"
    ).selectExpr("*", "'ids' AS export")
    numbered_df = with_presorted_row_number(
        records_df, ["export"], exports.FILE_SPLIT_COLUMNS, "position"
    )
    assert numbered_df.filter("id = position").count() == 3000


def test_exports_do_not_overwrite_by_default(odd_daily, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.write_csv(odd_daily, str(tmp_path))
