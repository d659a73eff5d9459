"""Write and read WARC 1.1 archives, with one gzip member per record and revisit records for duplicate payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    expr,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    timestamp_add,
    trim,
    unix_seconds,
    when,
)

from tallyhouse.errors import DataQualityError
from tallyhouse.llm.batches import Batches, map_batches, map_partitions
from tallyhouse.llm.decisions import broadcast_if_small
from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import Folder

SUFFIX = ".warc.gz"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_COLUMNS = (
    "file string, offset bigint, length bigint, record_type string, url string, date string, "
    "page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string"
)
READ_BYTES = 1 << 14
RECORDS_PER_BATCH = 512


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 10_000,
    compression_level: int = 4,
) -> None:
    """Write one record per page to a new folder. The payload is the `html` in UTF-8, or empty if that is null.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records that refer to it. Null ids rank lowest, and exact duplicates of the selected
    row are also written as responses.

    Page ids are stored in the extension fields `WARC-Page-ID` and `WARC-Refers-To-Page-ID`. A missing URL is written
    as `about:blank`, and a missing `fetched_at` timestamp as the Unix epoch. Line breaks in URLs are percent-encoded.
    """
    captures = _build_captures(pages, fetched_at)
    original = F.max(struct("page_id", "record_id", "url", "date")).alias("original")
    large_captures = captures.filter(octet_length("payload") >= min_revisit_bytes)
    originals = (
        large_captures.groupBy("digest")
        .agg(original, count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    resolved = lookup(
        captures,
        broadcast_if_small(originals, "200 + octet_length(original.url)"),
        "digest",
    )

    def compress_records(batch: pa.RecordBatch) -> list:
        return [
            [
                _gzip_without_trailing_zero(record, compression_level)
                for record in batch["record"].to_pylist()
            ]
        ]

    # Spark's text writer copies bytes unchanged, uses the commit protocol and supports all Hadoop file systems.
    # It requires a line separator, so each gzip member's trailing zero byte is stripped and written as the separator.
    members = map_batches(
        resolved.select(_format_record().cast("binary").alias("record")),
        compress_records,
        "member binary",
    )
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names("part-*"):
        if not output_folder.rename(name, name.removesuffix(".txt") + SUFFIX):
            raise OSError(
                f"{folder}/{name} could not be renamed, so readers would miss its records"
            )


def read_warc(
    spark: SparkSession, folder: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from a folder's `*.warc.gz` files. Each file must fit in a task's memory.

    Returns `file`, `offset` and `length` of the record's gzip member, `record_type`, `url`, `date`, `page_id`,
    `refers_to`, the full payload's `payload_bytes` and `payload_digest` (hex SHA-1), and optionally the `payload`,
    which is null for revisits. A truncated file, or a payload that does not match its digest, fails the job.
    """

    def parse_files(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _iter_captures(path, memoryview(content.as_buffer()))
                while rows := list(islice(records, RECORDS_PER_BATCH)):
                    yield [list(column) for column in zip(*rows)][
                        : None if with_payloads else -1
                    ]

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return map_partitions(
        files.select("path", "content"),
        parse_files,
        CAPTURE_COLUMNS + ", payload binary" * with_payloads,
    )


def _build_captures(pages: DataFrame, fetched_at: Column | None) -> DataFrame:
    url = replace(replace(trim("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    epoch_seconds = unix_seconds(lit(fetched_at).cast("timestamp"))
    fetched_at_utc = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(url, lit("")), lit(UNKNOWN_URL)).alias("url"),
        coalesce(
            date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(UNKNOWN_DATE)
        ).alias("date"),
        null_to_empty("html").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    # Use a deterministic, name-based UUID so that a retried task writes the same record.
    record_hash = md5(concat_ws(" ", "digest", "date", "url", "page_id"))
    urn = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", urn)


def _format_record() -> Column:
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    block = concat(
        _format_headers("HTTP/1.1 200 OK", http_fields),
        when(is_revisit, "").otherwise(col("payload")),
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "WARC-Refers-To-Page-ID": when(is_revisit, col("original.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    return concat(_format_headers("WARC/1.1", warc_fields), block, lit("\r\n\r\n"))


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member and strip the trailing zero byte.

    A member ends with the high byte of its uncompressed size. That byte can be nonzero for records of 16 MB or more,
    in which case an empty member is appended first.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _iter_captures(path: str, archive: memoryview) -> Iterator[tuple]:
    for offset, length, content in _members(path, archive):
        pos = 0
        while pos < len(content):
            fields, start = _parse_headers(content, pos)
            end = start + int(fields["content-length"])
            if fields["warc-type"] in ("response", "revisit"):
                yield path, offset, length, *_parse_capture(
                    fields, content[start:end], f"{path} at byte {offset}"
                )
            pos = end + len(b"\r\n\r\n")


def _members(path: str, archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset = 0
    while offset < len(archive):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        pos = offset
        while not decompressor.eof:
            if pos == len(archive):
                raise DataQualityError(
                    f"{path} ends inside the record at byte {offset}"
                )
            chunks.append(decompressor.decompress(archive[pos : pos + READ_BYTES]))
            pos = min(pos + READ_BYTES, len(archive)) - len(decompressor.unused_data)
        yield offset, pos - offset, b"".join(chunks)
        offset = pos


def _parse_headers(data: bytes, offset: int = 0) -> tuple[dict[str, str], int]:
    """Return the header fields after the start line, keyed by lowercase name, and the offset of the body."""
    end = data.find(b"\r\n\r\n", offset)
    end = len(data) if end < 0 else end
    lines = (
        line.partition(":")
        for line in data[offset:end].decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, end + 4


def _parse_capture(fields: dict[str, str], block: bytes, location: str) -> tuple:
    """Parse a response or revisit record.

    A revisit has no payload, so its size comes from the HTTP headers and its digest from the WARC headers.
    """
    http_fields, body_start = (
        _parse_headers(block) if block.startswith(b"HTTP/") else ({}, 0)
    )
    payload = None
    size = _parse_int(http_fields.get("content-length"))
    digest = _hex_sha1(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "response":
        payload = block[body_start:]
        expected_digest = digest
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise DataQualityError(
                f"the payload in {location} does not match its digest"
            )
    page_ids = map(
        _parse_int, (fields.get("warc-page-id"), fields.get("warc-refers-to-page-id"))
    )
    url = fields.get("warc-target-uri", UNKNOWN_URL)
    date = fields.get("warc-date", UNKNOWN_DATE)
    return fields["warc-type"], url, date, *page_ids, size, digest, payload


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _hex_sha1(labelled_digest: str) -> str | None:
    """Normalize a SHA-1 digest to hex, or return None for other algorithms. WARC writers use hex or Base32."""
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )
