"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes and, within a size band, a Hamming distance of at most k. For each band, the hash
domain is partitioned into more than k/2 parts, so two similar sets differ by at most one element in some part.
Each part is split into three cells, and all two-cell subsets are enumerated. One of these subsets excludes the
differing element. A signature is a hash of a set's elements in one subset, so similar sets share a signature.

Two optimizations preserve that guarantee. First, each band has a few extra parts, so similar sets share `spare`
additional signatures and the join can skip that many of each set's most frequent ones. Second, a set emits only its
largest subsets, just enough to guarantee those matches, because sparse subsets produce false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallyhouse.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_bounds,
    expand_indices,
    mix,
)

CELLS = 3
SUBSETS = list(combinations(range(CELLS), CELLS - 1))

BAND_UPPER_BOUNDS = np.ceil(8 * 1.5 ** np.arange(50)).astype(np.int64)
BAND_SHIFT = 57
DIFFERENCES_PER_SPARE = 5


@dataclass(frozen=True)
class PartEnum:
    """Signature generator for the Jaccard threshold 100 * intersection >= percent * union."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be between 1 and 100 percent")

    @property
    def spare(self) -> np.ndarray:
        """The number of signatures beyond the first that similar sets are guaranteed to share, per band."""
        return (
            self._band_distances + DIFFERENCES_PER_SPARE // 2
        ) // DIFFERENCES_PER_SPARE

    def signatures(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and signatures. Signature bits from `BAND_SHIFT` up encode the band.

        A pair is matched in the band of its smaller set, so each set also emits signatures for every lower band
        that could contain a similar set.
        """
        sizes = sets.sizes
        min_band = np.searchsorted(BAND_UPPER_BOUNDS, -(-sizes * self.percent // 100))
        set_idx, band_offset = expand_indices(
            np.where(
                sizes > 0, np.searchsorted(BAND_UPPER_BOUNDS, sizes) - min_band + 1, 0
            )
        )
        band = min_band[set_idx] + band_offset
        size = sizes[set_idx]
        num_parts = ((self._band_distances + self.spare) // 2 + 1)[band]

        counts, sums = map(
            _sum_by_subset, _aggregate_cells(sets, set_idx, num_parts * CELLS)
        )
        entry_idx, subset_idx = expand_indices(num_parts * len(SUBSETS))

        upper_bound = BAND_UPPER_BOUNDS[band]
        max_distance = self._distance(
            size,
            np.where(size <= upper_bound, self._largest_partner(size), upper_bound),
        )
        # The first differing element in a part invalidates two of its subsets; a second can invalidate the third.
        num_required = (
            max_distance + np.minimum(max_distance, num_parts) + self.spare[band] + 1
        )
        selected = _argsort_by_entry_and_count(entry_idx, counts)[
            subset_idx < num_required[entry_idx]
        ]

        hashes = mix(
            sums[selected] + GOLDEN_GAMMA * subset_idx[selected].view(np.uint64)
        ) >> (64 - BAND_SHIFT)
        entry_idx = entry_idx[selected]
        return set_idx[entry_idx], (band[entry_idx] << BAND_SHIFT) | hashes.view(
            np.int64
        )

    @property
    def _band_distances(self) -> np.ndarray:
        return self._distance(
            BAND_UPPER_BOUNDS, self._largest_partner(BAND_UPPER_BOUNDS)
        )

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def _aggregate_cells(
    sets: RaggedArray, set_idx: np.ndarray, num_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the elements in each cell. Cells are hash ranges, and each set must be sorted."""
    entry_idx, positions = expand_indices(sets.sizes[set_idx])
    elements = sets.values[sets.bounds[set_idx][entry_idx] + positions]
    cell_idx = sizes_to_bounds(num_cells)[entry_idx] + (
        (elements >> 33).view(np.int64) * num_cells[entry_idx] >> 31
    )
    counts = np.bincount(cell_idx, minlength=num_cells.sum())
    prefix_sums = np.append(np.uint64(0), np.cumsum(elements))
    return counts, np.diff(prefix_sums[sizes_to_bounds(counts)])


def _sum_by_subset(by_cell: np.ndarray) -> np.ndarray:
    by_part = by_cell.reshape(-1, CELLS)
    return np.column_stack(
        [sum(by_part[:, cell] for cell in subset) for subset in SUBSETS]
    ).ravel()


def _argsort_by_entry_and_count(
    entry_idx: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return indices sorted by entry, descending count and position, using a single packed sort key for speed."""
    keys = (
        (entry_idx << 40)
        | ((255 - np.minimum(counts, 255)) << 32)
        | np.arange(len(entry_idx))
    )
    return np.sort(keys) & 0xFFFFFFFF
