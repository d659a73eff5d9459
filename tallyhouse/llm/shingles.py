"""Build word shingle sets for text comparison, represented as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    WordOffsets,
    sizes_to_bounds,
    changes,
    expand_indices,
    mix,
)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the hashes of each text's distinct shingles of `width` words, after ASCII lowercasing.

    A text with fewer words yields a single shingle containing all of them. A text with no words yields an empty set.
    """
    words = WordOffsets.of(RaggedArray.of_texts(pc.ascii_lower(texts)))
    word_counts = np.diff(words.bounds)
    pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_counts), 0)

    shingle_counts = np.maximum(word_counts + pad_counts - width + 1, 0)
    text_idx, offsets = expand_indices(shingle_counts)
    starts = sizes_to_bounds(word_counts + pad_counts)[text_idx] + offsets
    shingle_hashes = padded_hashes[starts]
    for step in range(1, width):
        shingle_hashes = shingle_hashes * GOLDEN_GAMMA + padded_hashes[step:][starts]

    shingles = RaggedArray(mix(shingle_hashes), sizes_to_bounds(shingle_counts))
    for text_shingles in shingles.split():
        text_shingles.sort()
    is_first = changes(text_idx, shingles.values)
    return RaggedArray(
        shingles.values[is_first], sizes_to_bounds(is_first)[shingles.bounds]
    )
