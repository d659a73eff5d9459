import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.jobs import (
    PIECE_MODEL,
    read_table,
    sentencepiece_ids,
    tokenizer_file,
)
from tallyhouse.llm.piece_model import CONTROL, NORMAL, UNKNOWN, PieceModel
from tallyhouse.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tallyhouse.llm.prefix_viterbi import PrefixViterbi
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support import collect_multiset, to_multiset


def unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with the given piece scores, no byte fallback and whitespace preserved."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((text, score, NORMAL) for text, score in scores.items()),
    ]
    serialized = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    return b"".join(encode_field(1, piece) for piece in serialized) + encode_field(
        3, b"\x20\x00"
    )


@cache
def codec_and_library(kind: str) -> tuple[PieceCodec, SentencePieceProcessor]:
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "ab": -4.25,
        "ba": -4.125,
        "▁a": -5.5,
        "bab": -6.0625,
        "aa": -4,
        "▁▁": -3,
    }
    model = (
        unigram_model(scores)
        if kind == "unigram"
        else Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    )
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    ("kind", "letters"),
    [("unigram", "aaabbb  ?"), ("bpe", "aetthingrs..--==  ▁\n\ré語🙂")],
)
@settings(deadline=None, max_examples=200)
@given(data=st.data())
def test_token_ids_match_sentencepiece(kind, letters, data):
    codec, reference = codec_and_library(kind)
    texts = data.draw(
        st.lists(st.text(letters, max_size=60) | st.text(max_size=10), min_size=1)
    )
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def test_bpe_merges_of_repeated_characters_match_sentencepiece():
    codec, reference = codec_and_library("bpe")
    texts = [f"a{character * length}b" for character in " =.e" for length in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_each_trie_node_is_scored_once(monkeypatch):
    viterbi = PrefixViterbi(PieceModel.parse(unigram_model({"a": -1, "b": -1})))
    visited = []
    original_best_step = viterbi._best_step

    def best_step_spy(word, end, *args):
        visited.append(word[:end])
        return original_best_step(word, end, *args)

    monkeypatch.setattr(viterbi, "_best_step", best_step_spy)
    assert list(viterbi.encode_sorted(["aa", "aab", "ab"])) == [
        [2, 2],
        [2, 2, 3],
        [2, 3],
    ]
    assert visited == ["a", "aa", "aab", "ab"]


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="spans words"):
        PieceModel.parse(unigram_model({"a▁b": -1}))


def test_decodes_null_special_and_invalid_ids():
    codec, reference = codec_and_library("bpe")
    id_lists = [
        None,
        [],
        [1, *reference.encode("hi"), 2],
        [reference.piece_to_id("<0xFF>")],
    ]
    id_lists.append([*reference.encode("a"), None, 10**6])
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        "",
        "",
        "hi",
        "\ufffd",
        "a ⁇  ⁇ ",
    ]


def test_edge_case_rows_round_trip(spark):
    model_path = tokenizer_file(PIECE_MODEL)
    encoded_df = encode_pieces(
        table(spark, [*EDGE_CASE_ROWS, (30, "a▁mark")]),
        model_path,
        carry=["doc_id", "text", "ids"],
    )
    assert encoded_df.columns == ["doc_id", "text", "ids", "n_pieces", "lossless"]
    decoded_df = decode_pieces(encoded_df, model_path, carry=["doc_id", "lossless"])
    lossless_rows = [(doc_id, True, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert collect_multiset(decoded_df) == to_multiset(
        [*lossless_rows, (30, False, "a mark")]
    )
    assert (
        decode_pieces(encode_pieces(table(spark, []), model_path), model_path).collect()
        == []
    )


def test_job_matches_sentencepiece(spark, sample_dir):
    _, reference = codec_and_library("bpe")
    ids_by_doc = {
        row.doc_id: reference.encode(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected = ((doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items())
    assert collect_multiset(sentencepiece_ids(spark, sample_dir)) == to_multiset(
        expected
    )
