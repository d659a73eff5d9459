import json
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tallyhouse.llm.jobs import (
    BYTE_TOKENIZER,
    orc_token_files,
    read_table,
    tokenizer_file,
)
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.token_ids import TextEncoder
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_text, table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"ab'sté1.,<|   \n\t\u00a0\u3000", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_full_word_cache_does_not_affect_encoding(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.word_memo.REMEMBERED_WORDS", 5)
    for text in (generate_text(1, 3), generate_text(2, 3), generate_text(1, 4)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(tokenizer, text)
        ]


def test_normalizing_tokenizer_uses_full_text_encoding():
    normalizing_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    actual = (
        TextEncoder(normalizing_tokenizer.to_str())
        .encode(pa.array(EDGE_CASE_TEXTS))
        .to_pylist()
    )
    assert actual == [
        reference_token_ids(normalizing_tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path, tokenizer
):
    write_token_files(
        table(spark, EDGE_CASE_ROWS),
        output_dir := str(tmp_path / "ids"),
        tokenizer_file(BYTE_TOKENIZER),
        end_id=7,
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text), 7])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert support.to_multiset(
        (row.doc_id, row.ids) for row in rows
    ) == support.to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS[:-1]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows),
    ][:-1]
    orc_table = pa.concat_tables(
        orc.read_table(path) for path in sorted(Path(output_dir).glob("*.orc"))
    )
    assert orc_table["ids"].to_pylist() == [row.ids for row in rows]


def test_empty_table_produces_readable_files(spark, tmp_path):
    write_token_files(
        table(spark, []),
        output_dir := str(tmp_path / "ids"),
        tokenizer_file(BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, output_dir).collect() == []


def test_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    docs = spark.range(0, 24_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    output_dir = str(tmp_path / "ids")
    write_token_files(
        docs,
        output_dir,
        tokenizer_file(BYTE_TOKENIZER),
        end_id=2,
        shards=1,
        stripe_bytes=1 << 16,
    )
    (path,) = Path(output_dir).glob("*.orc")
    assert orc.ORCFile(path).nstripes > 2
    assert json.loads(Path(output_dir, "_shard_starts.json").read_text()) == [0]

    with support.settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(path.stat().st_size // 3)}
    ):
        assert (
            read_token_files(spark, output_dir)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        filtered_df = read_token_files(spark, output_dir).filter(f"doc_id = {doc_id}")
        n_matched = len(filtered_df.collect())
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(9000) == (1, 1000)
    # This ID is within its row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(9001) == (0, 0)


def test_job_reports_offset_and_checksum_for_every_document(
    spark, sample_dir, tokenizer
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = [*reference_token_ids(tokenizer, text), 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert support.collect_multiset(
        orc_token_files(spark, sample_dir)
    ) == support.to_multiset(expected)
