"""Cache token ids per distinct word. Most words in a corpus are repeats, so this is the main tokenization speedup."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.ragged import RaggedArray

REMEMBERED_WORDS = 400_000
MAX_CACHE_BYTES = 8 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """Token id cache for the first words a worker sees, which tend to include the most frequent ones.

    Its size is capped by both `REMEMBERED_WORDS` and `MAX_CACHE_BYTES`.
    """

    def __init__(self, encode_distinct: Callable[[pa.Array], pa.ListArray]):
        self._encode_distinct = encode_distinct
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: RaggedArray, split_offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text. `split_offsets` holds byte positions that no token can cross."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        ids_by_word = self._ids_of(RaggedArray(texts.values, bounds).as_texts())
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(bounds, texts.bounds)),
            ids_by_word.values,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_size = len(self._words)
        # Dictionary encoding lists values in order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_distinct(dict_encoded.dictionary[cache_size:])]
        )
        cumulative_bytes = RaggedArray.of_texts(
            dict_encoded.dictionary[:REMEMBERED_WORDS]
        ).bounds[1:]
        new_cache_size = np.searchsorted(cumulative_bytes, MAX_CACHE_BYTES, "right")
        self._words, self._ids = (
            dict_encoded.dictionary[:new_cache_size],
            ids[:new_cache_size],
        )
        return ids.take(dict_encoded.indices[cache_size:])
