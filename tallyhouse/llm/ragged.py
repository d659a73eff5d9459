"""Ragged arrays: variable-length sequences in one flat NumPy array, for vectorized processing of text batches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

RANGES_PER_BATCH = 8192


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build a ragged array of UTF-8 bytes from Arrow strings. Nulls are treated as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build a ragged array from Arrow integer lists. Null lists become empty, and null elements become -1."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().fill_null(-1).to_numpy(), sizes_to_bounds(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def split(self) -> list[np.ndarray]:
        """Return a view of each sequence."""
        return [
            self.values[start:end]
            for start, end in zip(self.bounds.tolist(), self.bounds[1:].tolist())
        ]

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def as_texts(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_string(), len(self.bounds) - 1, buffers)


class WordOffsets(NamedTuple):
    """Byte offsets (`starts`, `ends`) and `hashes` of the words in a batch. `bounds` delimits each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordOffsets:
        """Locate and hash the words in `texts`, splitting on ASCII whitespace."""
        data = texts.values
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        sep_before = np.append(True, is_space)
        sep_at = np.append(is_space, True)
        sep_before[texts.bounds] = sep_at[texts.bounds] = True
        starts = np.flatnonzero(~is_space & sep_before[:-1])
        ends = np.flatnonzero(~is_space & sep_at[1:]) + 1
        return cls(
            starts,
            ends,
            np.searchsorted(starts, texts.bounds),
            _hash_byte_ranges(data, starts, ends - starts),
        )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence sizes, return each element's sequence index and its position within that sequence."""
    sequence_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        sequence_idx,
        np.arange(len(sequence_idx)) - sizes_to_bounds(sizes)[sequence_idx],
    )


def changes(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    is_changed = np.ones(len(sorted_columns[0]), bool)
    is_changed[1:] = np.any(
        [column[1:] != column[:-1] for column in sorted_columns], axis=0
    )
    return is_changed


def run_lengths(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal rows."""
    return np.diff(
        np.flatnonzero(changes(*sorted_columns)), append=len(sorted_columns[0])
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * MIX_FACTORS[1]
    return values ^ (values >> 31)


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each range `hashes[start:end]`. Ranges must be non-empty.

    Ranges may overlap heavily, so they are expanded in batches to limit memory use.
    """
    result = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), RANGES_PER_BATCH):
        batch = slice(batch_start, batch_start + RANGES_PER_BATCH)
        range_idx, positions = expand_indices(ends[batch] - starts[batch])
        result[batch] = _combine_ordered_hashes(
            hashes[starts[batch][range_idx] + positions] + np.uint64(seed), positions
        )
    return result


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    range_idx, chunk_idx = expand_indices((lengths + 7) >> 3)
    excess_bits = 8 * np.maximum(8 * chunk_idx + 8 - lengths[range_idx], 0)
    chunks = uint64_view[starts[range_idx] + 8 * chunk_idx] << excess_bits.view(
        np.uint64
    )
    return _combine_ordered_hashes(
        mix(chunks), chunk_idx
    ) + GOLDEN_GAMMA * lengths.view(np.uint64)


def _combine_ordered_hashes(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        mix(hashes + GOLDEN_GAMMA * positions.view(np.uint64)),
        np.flatnonzero(positions == 0),
    )
