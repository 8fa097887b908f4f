"""Vectorized extraction of characters, words and shingles into arrays with one row per text.

Words and shingles are represented by 64-bit hashes, so hash collisions are treated as matches.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import cache

import numpy as np

from mailyield.llm.arrays import (
    Ragged,
    blocks,
    mix64,
    generate_hash_multipliers,
    sizes_to_offsets,
    concat_ranges,
)

NEWLINE, SPACE = ord("\n"), ord(" ")


class CharacterClass(IntEnum):
    """Character classes, ordered with letters first, followed by the other word characters."""

    LOWER = 0
    UPPER = 1
    UNCASED = 2
    ACCENT = 3
    DIGIT = 4
    BLANK = 5
    PUNCTUATION = 6
    SYMBOL = 7
    CONTROL = 8


# Maps a Unicode general category, or its first letter, to a character class.
_CATEGORIES = {
    "Ll": CharacterClass.LOWER,
    "Lu": CharacterClass.UPPER,
    "L": CharacterClass.UNCASED,
    "M": CharacterClass.ACCENT,
    "N": CharacterClass.DIGIT,
    "Z": CharacterClass.BLANK,
    "P": CharacterClass.PUNCTUATION,
    "S": CharacterClass.SYMBOL,
    "C": CharacterClass.CONTROL,
}
# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
_MARKUP = "#%&*@\\_"


@cache
def _build_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    get_class = cache(
        lambda category: int(_CATEGORIES.get(category, _CATEGORIES[category[0]]))
    )
    table = np.fromiter(map(get_class, categories), np.uint8)
    table[[*map(ord, _MARKUP)]] = CharacterClass.SYMBOL
    table[[*map(ord, "\t\n\v\f\r")]] = CharacterClass.BLANK
    return table


def code_points(texts: Sequence[str]) -> Ragged:
    """Return the code points of each text, with a newline appended as a separator."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return Ragged(
        np.frombuffer(encoded, "<u4"),
        sizes_to_offsets([len(text) + 1 for text in texts]),
    )


def classify_code_points(codes: Ragged) -> np.ndarray:
    """Return the ``CharacterClass`` of every code point."""
    table = _build_class_table()
    return np.concatenate(
        [table.take(codes.values[block]) for block in blocks(len(codes.values))]
    )


def is_ascii_whitespace(codes: Ragged) -> np.ndarray:
    """Return a boolean mask of the code points that are ASCII whitespace."""
    return (codes.values == SPACE) | (
        (codes.values >= ord("\t")) & (codes.values <= ord("\r"))
    )


def hash_runs(codes: Ragged, mask: np.ndarray) -> Ragged:
    """Hash each contiguous run of code points selected by ``mask``, which must exclude newlines."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    sums = np.zeros(len(starts), np.uint64)
    for block in blocks(len(mask)):
        if not len(characters := codes.values[block][mask[block]]):
            continue
        runs = slice(
            ends.searchsorted(block.start, "right"), starts.searchsorted(block.stop)
        )
        clipped_starts = np.maximum(starts[runs], block.start)
        lengths = np.minimum(ends[runs], block.stop) - clipped_starts
        terms = generate_hash_multipliers(lengths.max()).take(
            concat_ranges(np.zeros_like(lengths), lengths)
        )
        # The first run may have started in an earlier block.
        terms[: lengths[0]] = generate_hash_multipliers(
            lengths[0], clipped_starts[0] - starts[runs.start]
        )
        terms *= characters + 1
        sums[runs] += np.add.reduceat(terms, sizes_to_offsets(lengths)[:-1])
    return Ragged(mix64(sums), np.searchsorted(starts, codes.offsets))


def hash_whitespace_tokens(texts: Sequence[str]) -> Ragged:
    """Hash tokens delimited by ASCII whitespace, lowercasing ASCII letters only."""
    codes = code_points([text.encode().lower().decode() for text in texts])
    return hash_runs(codes, ~is_ascii_whitespace(codes))


def hash_alphanumeric_tokens(texts: Sequence[str]) -> Ragged:
    """Hash case-folded runs of letters and digits in any script."""
    codes = code_points([text.casefold() for text in texts])
    return hash_runs(codes, classify_code_points(codes) <= CharacterClass.DIGIT.value)


def hash_shingles(items: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` consecutive items, in order.

    A row shorter than ``width`` yields one shingle of all its items. An empty row yields none.
    """
    return Ragged.joined(iter_shingle_chunks(items, width))


def iter_shingle_chunks(items: Ragged, width: int) -> Iterator[Ragged]:
    """Yield shingle hashes in bounded chunks, each with one (possibly empty) row per input row."""
    weights = generate_hash_multipliers(width)
    sizes = items.sizes
    row_starts = items.offsets[:-1]
    crosses_row_end = np.zeros(len(items.values), bool)
    for shift in range(1, width):
        crosses_row_end[items.offsets[1:][sizes > shift] - shift] = True
    is_short = (sizes > 0) & (sizes < width)
    for block in blocks(len(items.values)):
        sums = items.values[block] * weights[0]
        for shift in range(1, width):
            shifted = items.values[block.start + shift : block.stop + shift]
            sums[: len(shifted)] += shifted * weights[shift]
        for row in np.flatnonzero(
            is_short & (row_starts >= block.start) & (row_starts < block.stop)
        ):
            sums[row_starts[row] - block.start] = (
                items[row] * weights[: sizes[row]]
            ).sum()
        yield Ragged(mix64(sums), items.within(block).offsets).drop(
            crosses_row_end[block]
        )
