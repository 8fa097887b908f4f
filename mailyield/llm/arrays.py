"""NumPy utilities for ragged arrays and 64-bit hashing."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Values processed per block. Bounds the size of wide temporary arrays regardless of row length.
BLOCK_VALUES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 mixer with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_CONSTANTS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_CONSTANTS[1]
    mixed ^= mixed >> 31
    return mixed


def generate_hash_multipliers(count: int, first: int = 0) -> np.ndarray:
    """Return ``count`` odd uint64s from a fixed pseudorandom sequence, from index ``first``."""
    return (
        mix64(np.arange(first + 1, first + count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)
        | 1
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def blocks(size: int) -> list[slice]:
    """Split ``size`` values into slices of at most ``BLOCK_VALUES``; 0 gives one empty slice."""
    return [
        slice(*bounds)
        for bounds in pairwise([*range(0, max(size, 1), BLOCK_VALUES), size])
    ]


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with weight below ``limit`` excluding its last element."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def find_sorted_indices(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` value in ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    indices = np.searchsorted(sorted_values, wanted)
    return np.where(sorted_values.take(indices, mode="clip") == wanted, indices, -1)


@dataclass(frozen=True)
class Ragged:
    """Ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Reassemble a ragged array from the ordered parts produced by ``within``."""
        values, offsets = zip(
            *((part.values, part.offsets) for part in parts), strict=True
        )
        return cls(np.concatenate(values), sum(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def within(self, block: slice) -> "Ragged":
        """Slice the flat values to ``block``, preserving the number of rows."""
        return Ragged(
            self.values[block], self.offsets.clip(block.start, block.stop) - block.start
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return sum(
            np.diff(
                np.searchsorted(np.flatnonzero(mask[block]), self.within(block).offsets)
            )
            for block in blocks(len(mask))
        )

    def drop(self, mask: np.ndarray) -> "Ragged":
        """Drop the values where ``mask`` is true, preserving the number of rows."""
        return Ragged(
            self.values[~mask], self.offsets - sizes_to_offsets(self.count(mask))
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def distinct(self) -> "Ragged":
        """Return a copy with the values in each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_duplicate = np.zeros(len(self.values) + 1, bool)
        is_duplicate[1:-1] = sorted_rows.values[1:] == sorted_rows.values[:-1]
        is_duplicate[self.offsets] = False
        return sorted_rows.drop(is_duplicate[:-1])

    def histograms(self, bins: int) -> np.ndarray:
        """Count the occurrences of each value from 0 to ``bins - 1`` in each row."""
        counts = np.zeros(len(self) * bins, np.int64)
        for part in map(self.within, blocks(len(self.values))):
            flat_indices = (
                np.repeat(np.arange(len(self)) * bins, part.sizes) + part.values
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        return counts.reshape(len(self), bins)
