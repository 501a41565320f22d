"""Read and write WARC archives (ISO 28500), deduplicating payloads with revisit records.

A capture is a row of `page_id`, `url`, `captured_at` (ISO 8601 string), `http_headers` and `payload` (both binary).
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    isnull,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from routelens.files import NO_CHECKSUM_FILES, Folder
from routelens.llm.rows import (
    bind_once,
    limit_arrow_batches,
    select_named,
    written_steps,
)
from routelens.plans.groups import skew_join_aggregate
from routelens.plans.scratch import materialize

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
# The delimiter Spark splits on while decompressing a file. Payloads may contain it too, so the chunks are reassembled.
_RECORD_START = f"{_CRLF}WARC/"
_RECORD_FIELDS = {
    "record_type": pa.string(),
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "captured_at": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "http_headers": pa.binary(),
}


def pages_to_captures(
    pages: DataFrame, captured_at: dt.datetime | None = None
) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to captures timestamped `captured_at`, which defaults to now.

    Null HTML becomes an empty payload.
    """
    payload = coalesce("html", lit("")).cast("binary")
    headers = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length(payload),
        },
    )
    timestamp = (captured_at or dt.datetime.now(dt.timezone.utc)).astimezone(
        dt.timezone.utc
    )
    return select_named(
        pages,
        page_id=col("page_id").cast("long"),
        url=col("url"),
        captured_at=lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"),
        http_headers=headers,
        payload=payload,
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_bytes: int = 0,
    records_per_file: int = 5_000,
    compression: int = 3,
) -> None:
    """Write captures to a new folder of .warc.gz files, each record with new headers and in its own gzip member.

    Identical payloads of at least `min_bytes` are deduplicated: the capture with the lowest page id is written as a
    response and the others as revisits. Null ids sort last and are omitted from the record; capture time and record id
    break ties. A null URL becomes about:blank, and whitespace in URLs is percent-encoded. Every row gets a record with
    a unique id, so a duplicate row refers to its first copy, or to the response that copy refers to.

    Only headers are shuffled by digest, and they are pre-aggregated, so a heavily duplicated payload causes no skew.
    Payloads are shuffled once, by record id.
    """
    spark = captures.sparkSession
    records = _add_digest_and_record_id(captures)
    is_small = F.length("payload") < min_bytes
    with written_steps(spark):
        # Materialize the row ids so they stay stable across task retries.
        index_columns = {
            "row": monotonically_increasing_id(),
            "payload": when(is_small, col("payload")),
        }
        indexed_records = materialize(records.withColumns(index_columns))
        headers = indexed_records.where("payload IS NULL")
        small_records = indexed_records.where("payload IS NOT NULL")
        revisits = materialize(
            _join_original_responses(headers, headers, "inner", "row").where(
                "row != original.row"
            )
        )
        duplicate_ids = (
            revisits.where("record_id != original.record_id")
            .select("record_id")
            .distinct()
        )
        originals = (
            records.where(~is_small)
            .dropDuplicates(["record_id"])
            .join(duplicate_ids, "record_id", "anti")
        )
        unique_id = _build_record_id("record_id", "row")
        responses = originals.unionByName(
            small_records.withColumn("record_id", unique_id).drop("row")
        )
        revisits = revisits.withColumn("record_id", unique_id)

        revisit_fields = {
            "WARC-Profile": lit(_REVISIT_PROFILE),
            "WARC-Refers-To": col("original.record_id"),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": col("original.captured_at"),
        }
        serialized = responses.select(
            _build_record("response", concat("http_headers", "payload"), {})
        )
        serialized = serialized.union(
            revisits.select(
                _build_record("revisit", col("http_headers"), revisit_fields)
            )
        )
        gzip_members = serialized.select(
            _gzip_member(col("record"), compression).cast("string")
        )
        gzip_members.write.options(
            **NO_CHECKSUM_FILES, maxRecordsPerFile=records_per_file
        ).text(path, "none", "\0")
    folder = Folder(spark, path)
    for name in folder.glob("part-*.txt"):
        folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the .warc and .warc.gz files under `path` into one row per response or revisit record.

    `payload_digest` (unprefixed base32 SHA-1) is computed from a response's payload, or read from a revisit's header.
    A .warc.gz file of any size is streamed a few records at a time; an uncompressed file is loaded fully into memory.
    A corrupt file fails the read with an error that names the file.
    """
    limit_arrow_batches(spark)
    schema = pa.schema(
        {**_RECORD_FIELDS, **({"payload": pa.binary()} if with_payloads else {})}
    )
    load = partial(
        spark.read.load, path, recursiveFileLookup=True, ignoreCorruptFiles=False
    )
    uncompressed = load("binaryFile", pathGlobFilter="*.warc").select("path", "content")
    # Gzip files are not splittable, so a single task reads all of a file's chunks, in order.
    compressed = load("text", pathGlobFilter="*.warc.gz", lineSep=_RECORD_START)
    chunks = uncompressed.union(
        compressed.select("_metadata.file_path", col("value").cast("binary"))
    )
    return chunks.mapInArrow(
        partial(_parse_archive_batches, schema=schema), from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the first response with the same payload digest.

    The revisit gets the response's page id as `refers_to`, its `payload_bytes` and, if the column exists, its `payload`.
    These are null for unmatched revisits. `records` is read more than once, so materialize it if it is expensive.
    """
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    resolved = _join_original_responses(
        revisits, responses, "left", *payload_columns
    ).withColumns(
        {
            "refers_to": col("original.page_id"),
            **{name: col("original")[name] for name in payload_columns},
        }
    )
    return responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved.drop("original")
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> None:
    """Rewrite the archives under `source` to `target` with deduplicated payloads. Fails if a revisit has no response.

    The source is decompressed once, into a scratch table.
    """
    missing_response_error = raise_error(
        concat_ws(" ", lit("no response has the payload of revisit"), "record_id")
    )
    with written_steps(spark):
        records = resolve_revisits(materialize(read_archives(spark, source)))
        write_archives(
            records.withColumn("payload", coalesce("payload", missing_response_error)),
            target,
            min_bytes,
        )


def _add_digest_and_record_id(captures: DataFrame) -> DataFrame:
    """Add the payload digest and a content-based record id, which is deterministic across task retries."""
    url = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    content_columns = {
        name: coalesce(name, lit(b"")) for name in ("http_headers", "payload")
    }
    records = select_named(
        captures,
        page_id=col("page_id"),
        url=url,
        captured_at=col("captured_at"),
        **content_columns,
    )
    with_digest = records.withColumn("payload_digest", _sha1_base32(col("payload")))
    return with_digest.withColumn(
        "record_id", _build_record_id("url", "payload_digest", "captured_at", "page_id")
    )


def _build_record_id(*columns: str) -> Column:
    digest = md5(concat_ws(" ", *columns))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _join_original_responses(
    records: DataFrame, responses: DataFrame, how: str, *extra_columns: str
) -> DataFrame:
    sort_key = struct(
        isnull("page_id").alias("unnumbered"),
        "page_id",
        "captured_at",
        "record_id",
        "url",
        *extra_columns,
    )
    originals = responses.groupBy("payload_digest").agg(
        F.min(sort_key).alias("original")
    )
    return skew_join_aggregate(records, originals, ["payload_digest"], how)


def _build_record(
    record_type: str, content: Column, extra_fields: dict[str, Column]
) -> Column:
    def serialize(block: Column) -> Column:
        fields = {
            "WARC-Type": lit(record_type),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": col("captured_at"),
            "WARC-Target-URI": col("url"),
            "WARC-Page-ID": col("page_id"),
            **extra_fields,
            "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
            "WARC-Block-Digest": concat(lit("sha1:"), _sha1_base32(block)),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": F.length(block),
        }
        return concat(
            _build_header_block("WARC/1.1", fields), block, lit(2 * _CRLF.encode())
        )

    return bind_once(content, serialize).alias("record")


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Return the header lines and the terminating blank line as bytes. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF)).cast("binary")


def _sha1_base32(content: Column) -> Column:
    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return bind_once(sha1(content), hex_to_base32)


def _gzip_member(record: Column, level: int) -> Column:
    """Compress a record to a gzip member minus its trailing zero byte, which the text writer adds as a line separator.

    This lets Spark's built-in writer create the files, on any file system and with tolerance for executor loss. The
    last byte is the most significant byte of the record length, so a record of 16 MB or more gets an empty member
    appended to make it zero.
    """

    @arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        members = (gzip.compress(record.as_py(), level, mtime=0) for record in records)
        zero_terminated = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        )
        return pa.array([member[:-1] for member in zero_terminated], pa.binary())

    return compress(record)


def _parse_archive_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["path"].to_pylist(), batch["content"], strict=True)
    )
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        try:
            for fields, block in _parse_records(
                io.BufferedReader(
                    _ReassembledStream(content.as_py() for _, content in file_chunks)
                )
            ):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(fields, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except (EOFError, KeyError, ValueError) as error:
            raise ValueError(f"{path} is no sound WARC file: {error!r}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on `_RECORD_START`."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(_RECORD_START.encode() + chunk)
            return self._current.readinto(buffer)
        return bytes_read


def _parse_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with its version")
        fields, name = {}, None
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t":
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        if len(block := stream.read(length)) != length:
            raise EOFError("a record is cut off")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    headers, separator, payload = (
        block.partition(2 * _CRLF.encode())
        if block.startswith(b"HTTP/")
        else (b"", b"", block)
    )
    page_id = fields.get("warc-page-id", "")
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "http_headers": headers + separator,
    }
    if row["record_type"] == "revisit":
        return {
            **row,
            "payload_digest": fields.get("warc-payload-digest", "")
            .rpartition(":")[2]
            .upper()
            or None,
        }
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        **row,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
