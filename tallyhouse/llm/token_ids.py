"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

A byte-level tokenizer pre-tokenizes a text with a fixed regex and encodes each piece independently. A text can
therefore be split wherever that regex is guaranteed to split, and each distinct word only has to be encoded once.
All other tokenizers are given the full texts.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.ragged import RaggedArray, sizes_to_bounds
from tallyhouse.llm.word_memo import TOKEN_IDS_TYPE, WordCache

MAX_WHITESPACE_CODE_POINT = 0x3000
WORDS_PER_STRING = 128
STRINGS_PER_CALL = 128

# Bit flags that classify a byte when looking for split points.
OPENS_WORD, ALPHANUMERIC, PUNCTUATION = 1, 2, 4


class TextEncoder:
    """Encoder that matches the library's ids for each full text, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            WordCache(self._encode_words) if _is_byte_level(self._tokenizer) else None
        )
        self._roles, self._token_bytes = _classify_bytes(self._tokenizer), _token_bytes(
            self._tokenizer
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        if self._memo is None:
            return self._encode_each(texts.fill_null(""))
        text_bytes = RaggedArray.of_texts(texts)
        return self._memo.encode(
            text_bytes, np.flatnonzero(self._cuts_before(text_bytes))
        )

    def _cuts_before(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of split points: before a word's leading space, and between an alphanumeric and punctuation."""
        flags = self._roles[texts.values]
        is_split = np.zeros(len(texts.values) + 1, bool)
        is_split[:-2] = (texts.values[:-1] == ord(" ")) & (flags[1:] & OPENS_WORD > 0)
        is_split[texts.bounds - 1] = False
        is_split[1:-1] |= (flags[:-1] & ALPHANUMERIC > 0) & (
            flags[1:] & PUNCTUATION > 0
        )
        return is_split

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Encoding many short strings is slow, so words are concatenated and the ids are mapped back by byte offset.
        """
        word_bytes = RaggedArray.of_texts(words)
        is_boundary = ~self._cuts_before(word_bytes)[word_bytes.bounds]
        is_boundary[::WORDS_PER_STRING] = True
        ids = (
            self._encode_each(
                RaggedArray(
                    word_bytes.values, word_bytes.bounds[is_boundary]
                ).as_texts()
            )
            .flatten()
            .to_numpy()
        )
        return RaggedArray(
            ids,
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), word_bytes.bounds),
        ).as_lists()

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), STRINGS_PER_CALL):
            strings = texts.slice(start, STRINGS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return one cached encoder per Python worker, so that its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has only one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether texts reach the standard split regex unchanged and every token represents exactly its bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or not isinstance(model, BPE)
    ):
        return False
    if (
        pre_tokenizer.add_prefix_space
        or model.dropout
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    ):
        return False
    return pre_tokenizer.use_regex and None not in map(
        tokenizer.token_to_id, ByteLevel.alphabet()
    )


def _classify_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of split flags for each byte value.

    Added tokens are matched before the regex is applied, so no split may fall inside one or before its leading space.
    """
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    whitespace = [
        character.encode()
        for character in map(chr, range(MAX_WHITESPACE_CODE_POINT + 1))
        if character.isspace()
    ]
    flags = np.full(256, OPENS_WORD, np.uint8)
    flags[[text[0] for text in added_tokens + whitespace]] = 0
    flags[list((string.ascii_letters + string.digits).encode())] |= ALPHANUMERIC
    flags[
        list(set(string.punctuation.encode()).difference(*added_tokens))
    ] |= PUNCTUATION
    return flags


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
