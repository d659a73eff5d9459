import base64
import gzip
from hashlib import sha1
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_seconds

from tallyhouse.llm.capture_index import (
    get_capture_history,
    build_capture_index,
    loser_tree_merge,
    url_key,
)
from tallyhouse.llm.jobs import warc_capture_index
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.sources.folders import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGE_SCHEMA, query_expected_rows, table
from tests.support import collect_multiset, to_multiset

LARGE, SMALL = "é" * 500, "é" * 499 + "a"


def make_third_party_record(
    record_type: str, payload: bytes, digest_input: bytes
) -> bytes:
    """Build a WARC record as third-party tools write it, with a Base32 digest and no page ID."""
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    digest = base64.b32encode(sha1(digest_input).digest()).decode()
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    header += f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(
        key for run in runs for key in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@www.Example.org:443/A/b?y=2&x=1#top": "org,example)/a/b?x=1&y=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "No URL": "no url",
        None: "",
    }
    assert spark.range(1).select(
        *(url_key(lit(url)) for url in expected_keys)
    ).first() == tuple(expected_keys.values())


def test_edge_case_pages_round_trip(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        SMALL,
        SMALL,
        "z" * (1 << 24),
    ]
    responses = [
        (page_id, f"http://a.org/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    responses += [
        (50, None, LARGE),
        (50, None, LARGE),
        (51, "http://a.org/\r\nWARC-Type: x", ""),
    ]
    revisits = [(40, "http://a.org/copy", LARGE), (None, "", LARGE)]
    write_warc(
        table(spark, responses + revisits, PAGE_SCHEMA),
        warc_dir := str(tmp_path / "warc"),
        records_per_file=4,
    )

    def get_length_and_digest(html):
        return len(payload := (html or "").encode()), sha1(payload).hexdigest()

    rows = read_warc(spark, warc_dir).collect()
    expected = [
        ("response", page_id, None, *get_length_and_digest(html), (html or "").encode())
        for page_id, _, html in responses
    ]
    expected += [
        ("revisit", page_id, 50, *get_length_and_digest(html), None)
        for page_id, _, html in revisits
    ]
    assert to_multiset((row.record_type, *row[6:]) for row in rows) == to_multiset(
        expected
    )
    sanitized_urls = {row.url for row in rows if row.page_id in (None, 50, 51)}
    assert sanitized_urls == {"about:blank", "http://a.org/%0D%0AWARC-Type: x"}

    archives = {
        path.name: path.read_bytes() for path in Path(warc_dir).glob("*.warc.gz")
    }
    assert sum(row.length for row in rows) + len(gzip.compress(b"")) == sum(
        map(len, archives.values())
    )
    for row in rows:
        record = gzip.decompress(
            archives[Path(row.file).name][row.offset : row.offset + row.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert record.endswith(b"\r\n\r\n" + (row.payload or b"") + b"\r\n\r\n")


def test_index_is_sorted_when_one_url_spans_many_ranges(spark, tmp_path):
    pages = [
        (n, f"http://{'www.hot' if n % 2 else f'site{n % 7}'}.org/", f"page {n}")
        for n in range(300)
    ]
    fetched_at = timestamp_seconds(col("page_id") * 37 % 50)
    write_warc(
        table(spark, pages, PAGE_SCHEMA, partitions=5),
        warc_dir := str(tmp_path / "warc"),
        fetched_at=fetched_at,
    )
    index_df = build_capture_index(spark, warc_dir, captures_per_range=25)
    rows = sorted(
        index_df.collect(),
        key=lambda row: (row.url_key, row.date, row.file, row.offset),
    )
    assert (
        [row.position for row in rows]
        == sorted(row.page_id for row in rows)
        == list(range(300))
    )

    history = get_capture_history(index_df, "HTTPS://hot.org").collect()
    assert [row.capture_number for row in history] == list(range(1, 151))
    assert [row.date for row in history] == sorted(
        f"1970-01-01T00:00:{n * 37 % 50:02}Z" for n in range(1, 300, 2)
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_third_party_record("request", b"", b"")
        + make_third_party_record("response", b"x", b"x")
    )
    actual = (
        read_warc(spark, str(tmp_path))
        .select("page_id", "payload_digest", "payload")
        .collect()
    )
    assert actual == [(None, sha1(b"x").hexdigest(), b"x")]


# Both archives are deliberately corrupt: one has a mismatched digest and the other is truncated.
@pytest.mark.parametrize(
    ("digested", "kept", "complaint"),
    [(b"y", None, "its digest"), (b"x", -3, "ends inside")],
)
def test_read_raises_on_corrupt_archive(spark, tmp_path, digested, kept, complaint):
    (tmp_path / "a.warc.gz").write_bytes(
        make_third_party_record("response", b"x", digested)[:kept]
    )
    with pytest.raises(Exception, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_write_raises_when_archive_rename_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "rename", lambda *_: False)
    with pytest.raises(OSError, match="could not be renamed"):
        write_warc(
            table(spark, [(1, "http://example.org/", SMALL)], PAGE_SCHEMA),
            str(tmp_path / "warc"),
        )


def test_empty_table_produces_empty_index(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), warc_dir := str(tmp_path / "warc"))
    assert build_capture_index(spark, warc_dir).collect() == []


def test_job_matches_reference_query(spark, sample_dir):
    index_df = warc_capture_index(spark, sample_dir)
    assert collect_multiset(index_df, *index_df.columns[:5]) == query_expected_rows(
        sample_dir, "archived_pages"
    )
