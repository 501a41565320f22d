from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import random
import zlib
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest

from routelens.llm import queries, warc
from tests.comparing import assert_rows_equal
from tests.llm.samples import read_parquet_rows, table

CRAWL_TIME = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
LARGE_PAYLOAD = "0123456789abcdef" * 2**20
PAGES = [
    (5, "http://a.example/x y\r\nWARC-Type: other", WARC_LIKE_PAYLOAD),
    (3, "http://b.example/", WARC_LIKE_PAYLOAD),
    (3, "http://b.example/", WARC_LIKE_PAYLOAD),
    (None, "http://c.example/", WARC_LIKE_PAYLOAD),
    (7, None, None),
    (8, "http://d.example/", ""),
    (9, "http://e.example/", LARGE_PAYLOAD),
]


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_gzip_members(archive_dir: Path) -> list[bytes]:
    members = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return [member for member in members if member]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "pages"
    pages_df = table(spark, PAGES, "page_id long, url string, html string")
    warc.write_archives(warc.pages_to_captures(pages_df, CRAWL_TIME), str(archive_dir))
    return archive_dir


def test_each_gzip_member_is_one_valid_record(archives):
    records = {}
    for member in read_gzip_members(archives):
        header, _, body = member.partition(b"\r\n\r\n")
        version, _, header = header.partition(b"\r\n")
        fields = BytesHeaderParser().parsebytes(header)
        block = body.removesuffix(b"\r\n\r\n")
        assert (version, fields["WARC-Date"]) == (b"WARC/1.1", "2024-05-06T07:08:09Z")
        assert len(fields.get_all("WARC-Type")) == 1
        assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
            len(block),
            f"sha1:{digest(block)}",
        )
        records[fields["WARC-Record-ID"]] = fields, block.partition(b"\r\n\r\n")[2]
    assert len(records) == len(PAGES)
    for fields, payload in records.values():
        if fields["WARC-Type"] == "revisit":
            original_fields, _ = records[fields["WARC-Refers-To"]]
            assert (payload, fields["WARC-Payload-Digest"]) == (
                b"",
                original_fields["WARC-Payload-Digest"],
            )


def test_round_trip_restores_every_payload(spark, archives):
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(archives)))
    assert_rows_equal(
        records_df.select(
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "payload",
            "payload_bytes",
            "payload_digest",
        ),
        [
            (*fields, text.encode(), len(text.encode()), digest(text.encode()))
            for *fields, text in [
                (3, "http://b.example/", "response", None, WARC_LIKE_PAYLOAD),
                (3, "http://b.example/", "revisit", 3, WARC_LIKE_PAYLOAD),
                (
                    5,
                    "http://a.example/x%20y%0D%0AWARC-Type:%20other",
                    "revisit",
                    3,
                    WARC_LIKE_PAYLOAD,
                ),
                (None, "http://c.example/", "revisit", 3, WARC_LIKE_PAYLOAD),
                (7, "about:blank", "response", None, ""),
                (8, "http://d.example/", "revisit", 7, ""),
                (9, "http://e.example/", "response", None, LARGE_PAYLOAD),
            ]
        ],
    )


def test_deduplicating_third_party_archives_respects_min_bytes(spark, tmp_path):
    def make_record(record_type: str, day: int, payload: str) -> str:
        block = f"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n{payload}"
        fields = f"warc-type: {record_type}\r\nWARC-Date: 2024-01-0{day}T00:00:00Z\r\nWARC-Target-URI: http://{day}.example/"
        return f"WARC/1.0\r\n{fields}\r\nNote: folded\r\n  line\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    record_specs = [
        ("request", 1, "long"),
        ("response", 3, "long"),
        ("response", 2, "long"),
    ]
    record_specs += [("response", 4, "x"), ("response", 5, "x")]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(
        "".join(make_record(*spec) for spec in record_specs).encode()
    )
    warc.deduplicate_archives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "lean"), min_bytes=4
    )
    assert_rows_equal(
        warc.read_archives(spark, str(tmp_path / "lean")).select(
            "url", "record_type", "payload"
        ),
        [
            ("http://2.example/", "response", b"long"),
            ("http://3.example/", "revisit", None),
            ("http://4.example/", "response", b"x"),
            ("http://5.example/", "response", b"x"),
        ],
    )


def test_duplicate_rows_below_min_bytes_are_responses_with_unique_ids(spark, tmp_path):
    rows = [(1, "http://a.example/", "x")] * 3 + [
        (2, "http://b.example/", "long"),
        (3, None, "long"),
    ] * 2
    pages_df = table(spark, rows, "page_id long, url string, html string")
    warc.write_archives(
        warc.pages_to_captures(pages_df, CRAWL_TIME),
        str(tmp_path / "pages"),
        min_bytes=4,
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "pages"))
    )
    assert records_df.select("record_id").distinct().count() == len(rows)
    assert_rows_equal(
        records_df.select("page_id", "record_type", "refers_to"),
        [(1, "response", None)] * 3
        + [(2, "response", None), (2, "revisit", 2)]
        + [(3, "revisit", 2)] * 2,
    )


def test_streams_binary_payloads_across_arrow_batches(spark, settings, tmp_path):
    # Synthetic payloads of random bytes, interleaved with full and partial record start markers.
    rng = random.Random(0)
    markers = [b"\r\nWARC/", b"\r\nWARC/\r\nWARC/", b"\r\r\nWAR", b"\r", b"\xff\xfe"]
    payloads = [
        b"".join(
            rng.randbytes(rng.randrange(40)) + rng.choice(markers)
            for _ in range(num_chunks)
        )
        for num_chunks in range(200)
    ]
    header_template = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Page-ID: %d\r\nContent-Length: %d\r\n\r\n"
    records = [
        header_template % (page_id, len(payload)) + payload + b"\r\n\r\n"
        for page_id, payload in enumerate(payloads)
    ]
    (tmp_path / "one-member.warc.gz").write_bytes(gzip.compress(b"".join(records[::2])))
    (tmp_path / "many-members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    assert_rows_equal(
        warc.read_archives(spark, str(tmp_path)).select("page_id", "payload"),
        list(enumerate(payloads)),
    )


def test_corrupt_gzip_raises_even_with_ignore_corrupt_files(spark, settings, tmp_path):
    # The file is intentionally truncated.
    record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\n"
        + random.Random(0).randbytes(500)
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-100])
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    # The record is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    )
    with pytest.raises(Exception, match="cut.warc is no sound WARC file"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_query_reports_every_page(spark, dataset):
    first_id_by_html, expected = {}, []
    for page_id, url, html in sorted(
        read_parquet_rows(dataset, "pages", "page_id", "url", "html")
    ):
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(html.encode()),
                digest(html.encode()),
                *type_and_reference,
                url,
            )
        )
    assert_rows_equal(queries.archived_pages(spark, dataset), expected)
