"""HyperMinHash sketches for sets of 64-bit hashes, based on Yu and Weber (2017).

Each hash is assigned to a bucket. A 16-bit register encodes the bucket's minimum hash as its
leading-zero count and the ten bits after the first set bit, like a small floating-point number.
Two sets match in a register with probability close to their Jaccard similarity, plus collisions.
"""

import math

import numpy as np

from mailyield.llm.arrays import Ragged, mix64, generate_hash_multipliers

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# Number of hash bits compared within a bucket; a double represents them exactly.
_VALUE_BITS = 52
_EMPTY_BUCKET = 2**_VALUE_BITS


def compute_sketches(sets: Ragged) -> np.ndarray:
    """Return one row of registers per set. The registers of an empty set are meaningless.

    A small set leaves buckets empty, and bands of empty buckets would match any other small set.
    Sketches are therefore densified by rehashing, doubling the number of hash functions each round,
    until every bucket is filled. Filled buckets are never overwritten, so sketches stay comparable.
    """
    minima = np.full((len(sets), BUCKETS), _EMPTY_BUCKET, np.uint64)
    unfilled = np.flatnonzero(sets.sizes)
    num_hashes = 1
    while len(unfilled):
        unfilled_sets = sets.take(unfilled)
        hashes = mix64(
            generate_hash_multipliers(num_hashes, num_hashes)[:, None]
            + unfilled_sets.values
        )
        flat_indices = unfilled_sets.owners() * BUCKETS + (
            hashes >> (64 - BUCKET_BITS)
        ).view(np.int64)
        new_minima = np.full((len(unfilled), BUCKETS), _EMPTY_BUCKET, np.uint64)
        np.minimum.at(
            new_minima.ravel(),
            flat_indices.ravel(),
            hashes.ravel() & (_EMPTY_BUCKET - 1),
        )
        prev_minima = minima[unfilled]
        minima[unfilled] = merged_minima = np.where(
            prev_minima == _EMPTY_BUCKET, new_minima, prev_minima
        )
        unfilled = unfilled[(merged_minima == _EMPTY_BUCKET).any(axis=1)]
        num_hashes = 2 * num_hashes
    return compress(minima % _EMPTY_BUCKET)


def compress(minima: np.ndarray) -> np.ndarray:
    """Encode 52-bit values as registers: leading-zero count in the high bits, mantissa in the low."""
    fraction, bit_length = np.frexp(np.maximum(minima, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return ((_VALUE_BITS - bit_length) << MANTISSA_BITS | mantissa).astype(
        REGISTER_DTYPE
    )


def collision_rate(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the probability that disjoint sets of the given sizes collide in a register."""

    def compute_leading_zero_pmf(set_sizes: np.ndarray) -> np.ndarray:
        hashes_per_bucket = np.maximum(set_sizes / BUCKETS, 1)[:, None]
        return np.diff((1 - 0.5 ** np.arange(_VALUE_BITS)) ** hashes_per_bucket)

    same_zero_count_prob = (
        compute_leading_zero_pmf(sizes) * compute_leading_zero_pmf(other_sizes)
    ).sum(axis=1)
    return same_zero_count_prob / 2**MANTISSA_BITS


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the fraction of matching registers per row, corrected for random collisions."""
    collision_prob = collision_rate(sizes, other_sizes)
    return np.maximum(
        (registers == other_registers).mean(axis=1) - collision_prob, 0
    ) / (1 - collision_prob)


def choose_band_size(similarity: float, miss_rate: float) -> int:
    """Return the largest band size with a false negative rate <= ``miss_rate`` at ``similarity``."""
    miss_rates = {
        size: (1 - similarity**size) ** (BUCKETS // size)
        for size in range(1, BUCKETS + 1)
    }
    return max(
        (size for size, rate in miss_rates.items() if rate <= miss_rate), default=1
    )


def jaccard_lower_bound(similarity: float, miss_rate: float) -> float:
    """Return the estimate cutoff with a false negative rate <= ``miss_rate`` at ``similarity``."""
    binomial_pmf = [
        math.comb(BUCKETS, matches)
        * similarity**matches
        * (1 - similarity) ** (BUCKETS - matches)
        for matches in range(BUCKETS + 1)
    ]
    # Allow half a register of slack for the collision correction.
    return (int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate)) - 0.5) / BUCKETS
