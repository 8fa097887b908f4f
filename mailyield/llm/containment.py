"""MinHash index for containment search of short texts, based on LSH Ensemble (Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is tiny between an item and a long document even if the
item is fully contained. Items are therefore partitioned by size, and for each partition a document
is split into windows the size of the partition's largest item. Within a partition, the containment
threshold gives a lower bound on the probability of a MinHash collision between the item and some
window, regardless of where the shared shingles occur. That bound determines the number of hash
functions for the partition.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from mailyield.llm.arrays import (
    Ragged,
    find_sorted_indices,
    generate_hash_multipliers,
    concat_ranges,
)
from mailyield.llm.words import hash_alphanumeric_tokens, hash_shingles

# Maximum number of windows hashed per batch, regardless of document length.
_WINDOWS_PER_STEP = 8192
# Minimum number of slots per MinHash value in a partition's prefilter table.
_SLOTS_PER_KEY = 16


@dataclass(frozen=True)
class ContainmentConfig:
    """Criteria for deciding whether a document contains an item.

    Attributes:
        shingle_words: number of consecutive words per shingle. Texts are compared as shingle sets,
            ignoring case and punctuation. An item with fewer words must appear in full.
        percent: minimum percentage of the item's shingles that must appear in the document.
        miss_rate: maximum false negative rate for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 50
    miss_rate: float = 1e-6

    def hash_functions(self, min_size: int, max_size: int) -> int:
        """Return the number of hash functions for items of ``min_size`` to ``max_size`` shingles."""
        collision_prob = math.ceil(min_size * self.percent / 100) / (
            min_size + max_size - 1
        )
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log(self.miss_rate, 1 - collision_prob))
        )


class _SignaturePartition:
    """MinHash signatures of similarly sized items, stored as a sorted array of MinHash values."""

    def __init__(
        self, items: np.ndarray, shingle_sets: Ragged, config: ContainmentConfig
    ):
        self._window = int(shingle_sets.sizes.max())
        self._functions = generate_hash_multipliers(
            config.hash_functions(int(shingle_sets.sizes.min()), self._window)
        )
        minhashes = self._minima(
            shingle_sets.values, shingle_sets.offsets[:-1], shingle_sets.offsets[1:]
        ).ravel()
        order = np.argsort(minhashes)
        self._keys = minhashes[order]
        self._items = items.astype(np.int32)[order % len(items)]
        self._possible = np.zeros(
            2 ** (_SLOTS_PER_KEY * len(minhashes)).bit_length(), bool
        )
        self._possible[self._slots(minhashes)] = True

    def candidates(self, documents: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) where a window shares a MinHash with the items."""
        window_counts = -(-documents.sizes // self._window)
        doc_indices = np.repeat(np.arange(len(documents)), window_counts)
        starts = (
            documents.offsets[doc_indices]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self._window
        )
        hits = [np.empty(0, np.int64)]
        for batch_start in range(0, len(doc_indices), _WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_STEP)
            ends = documents.offsets[doc_indices[batch] + 1]
            minhashes = self._minima(documents.values, starts[batch], ends).ravel()
            positions = np.flatnonzero(self._possible.take(self._slots(minhashes)))
            key_indices = find_sorted_indices(self._keys, minhashes[positions])
            hit_docs = doc_indices[batch][positions[key_indices >= 0] % len(ends)]
            hits.append(
                np.unique(hit_docs * len(self._keys) + key_indices[key_indices >= 0])
            )
        hit_docs, key_indices = np.divmod(
            np.unique(np.concatenate(hits)), len(self._keys)
        )
        for doc_idx in np.unique(hit_docs).tolist():
            run_starts = key_indices[hit_docs == doc_idx]
            run_lengths = (
                np.searchsorted(self._keys, self._keys[run_starts], "right")
                - run_starts
            )
            yield doc_idx, np.unique(
                self._items[concat_ranges(run_starts, run_lengths)]
            )

    def _minima(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute the MinHash per hash function and window, clipping windows at the text's end."""
        offsets = np.arange(min(self._window, (ends - starts).max()))
        windows = hashes[np.minimum(starts + offsets[:, None], ends - 1)]
        return np.stack(
            [(windows * multiplier).min(axis=0) for multiplier in self._functions]
        )

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self._possible) - 1)


class ContainmentIndex:
    """Index of items for containment search. Items with no words never match."""

    def __init__(self, texts: Sequence[str], config: ContainmentConfig):
        self._percent = config.percent
        self._by_width: dict[
            int, tuple[np.ndarray, Ragged, list[_SignaturePartition]]
        ] = {}
        tokens = hash_alphanumeric_tokens(texts)
        widths = np.minimum(tokens.sizes, config.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            shingle_sets = hash_shingles(tokens.take(item_indices), width).distinct()
            size_classes = np.ceil(np.log2(shingle_sets.sizes))
            partition_members = [
                np.flatnonzero(size_classes == size_class)
                for size_class in np.unique(size_classes)
            ]
            partitions = [
                _SignaturePartition(indices, shingle_sets.take(indices), config)
                for indices in partition_members
            ]
            self._by_width[width] = item_indices, shingle_sets, partitions

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, item shingle count, shared shingle count) for each match.

        Every candidate is verified against all shingles of the full text.
        """
        tokens = hash_alphanumeric_tokens(texts)
        for width, (item_indices, shingle_sets, partitions) in self._by_width.items():
            documents = hash_shingles(tokens, width)
            for partition in partitions:
                for doc_idx, candidates in partition.candidates(documents):
                    candidate_sets = shingle_sets.take(candidates)
                    shared_counts = candidate_sets.count(
                        find_sorted_indices(
                            np.sort(documents[doc_idx]), candidate_sets.values
                        )
                        >= 0
                    )
                    overlaps = np.column_stack(
                        [item_indices[candidates], candidate_sets.sizes, shared_counts]
                    )
                    for match in overlaps[
                        100 * shared_counts >= self._percent * candidate_sets.sizes
                    ].tolist():
                        yield doc_idx, *match
