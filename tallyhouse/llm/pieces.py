"""SentencePiece encoding and decoding, with token ids that match the `sentencepiece` library.

Each task splits a batch of texts into words at space markers, sorts the distinct uncached words, segments them with
shared-prefix Viterbi, and concatenates the per-word ids for each text. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.piece_model import SPACE_MARKER, PieceModel
from tallyhouse.llm.prefix_viterbi import PrefixViterbi
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.word_memo import TOKEN_IDS_TYPE, WordCache

WORDS_PER_BATCH = 8192


def encode_pieces(
    docs: DataFrame, model_file: str, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full text, returning the `carry` columns plus `ids`, `n_pieces` and `lossless`.

    `lossless` is true if decoding reproduces the text. It is false when the model normalizes a character or the
    text contains the space marker U+2581. Null text is treated as empty and has no ids. Duplicate rows are preserved.
    """

    def encode(codec: PieceCodec, texts: pa.Array) -> list:
        texts = texts.fill_null("")
        ids = codec.encode(texts)
        return [ids, ids.value_lengths(), pc.equal(codec.decode(ids), texts)]

    return _apply_codec(
        docs,
        "text",
        model_file,
        carry,
        encode,
        "ids array<int>, n_pieces bigint, lossless boolean",
    )


def decode_pieces(
    encoded: DataFrame, model_file: str, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids`, returning the `carry` columns plus `text`.

    A null array decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary ids decode as
    the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _apply_codec(
        encoded,
        "ids",
        model_file,
        carry,
        lambda codec, ids: [codec.decode(ids)],
        "text string",
    )


class PieceCodec:
    """Encodes and decodes Arrow batches within a single Python worker."""

    def __init__(self, model_file: bytes):
        self._model = PieceModel.parse(model_file)
        self._normalize = SentencePieceProcessor(model_proto=model_file).normalize
        self._viterbi = PrefixViterbi(self._model)
        self._memo = WordCache(self._encode_distinct)
        self._surfaces = pa.array(self._model.surfaces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = RaggedArray.of_texts(
            pa.array(map(self._normalize, texts.to_pylist()), pa.large_string())
        )
        first_byte, second_byte, third_byte = SPACE_MARKER.encode()
        marker_pos = np.flatnonzero(normalized.values == first_byte)
        marker_pos = marker_pos[
            (normalized.values[marker_pos + 1] == second_byte)
            & (normalized.values[marker_pos + 2] == third_byte)
        ]
        # Keep consecutive markers with the following word, because a piece can contain multiple markers.
        return self._memo.encode(
            normalized, marker_pos[np.diff(marker_pos, prepend=-4) > 3]
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids, bounds = RaggedArray.of_lists(encoded)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        piece_bytes = RaggedArray.of_texts(self._surfaces.take(ids))
        prefix = " " if self._model.adds_prefix else ""
        texts = RaggedArray(piece_bytes.values, piece_bytes.bounds[bounds]).split()
        return pa.array(
            [
                text.tobytes().decode(errors="replace").removeprefix(prefix)
                for text in texts
            ],
            pa.string(),
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        batch_starts = range(0, len(words), WORDS_PER_BATCH)
        sorted_words = chain.from_iterable(
            words.take(order.slice(start, WORDS_PER_BATCH)).to_pylist()
            for start in batch_starts
        )
        encoded = self._viterbi.encode_sorted(sorted_words)
        ids = pa.chunked_array(
            [list(islice(encoded, WORDS_PER_BATCH)) for _ in batch_starts],
            TOKEN_IDS_TYPE,
        ).combine_chunks()
        return ids.take(pc.sort_indices(order))


@lru_cache(maxsize=1)
def worker_codec(model_file: bytes) -> PieceCodec:
    """Return this Python worker's cached codec, so that its word cache is reused across tasks."""
    return PieceCodec(model_file)


def _apply_codec(
    df: DataFrame,
    input_col: str,
    model_file: str,
    carry: Sequence[str],
    codec_fn: Callable[[PieceCodec, pa.Array], list],
    result_ddl: str,
) -> DataFrame:
    """Apply `codec_fn` to `input_col` in batches. Result columns replace `carry` columns of the same name."""
    model_proto = Path(model_file).read_bytes()
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name for name in carry if name.lower() not in result_schema.names
    ]
    schema = StructType(
        df.select(*passthrough_cols).schema.fields + result_schema.fields
    )

    def process_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns[:-1],
            *codec_fn(worker_codec(model_proto), batch.columns[-1]),
        ]

    input_df = df.select(*passthrough_cols, input_col).toDF(
        *(f"column_{i}" for i in range(len(passthrough_cols) + 1))
    )
    return map_batches(input_df, process_batch, schema.toDDL())
