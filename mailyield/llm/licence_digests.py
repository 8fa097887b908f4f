"""Licence text canonicalization and the digests used for licence matching.

Copies of a licence can differ in case, punctuation, line breaks, comment markers, copyright lines,
holder name and some spellings. Normalizing these gives every copy the same text and digest.
"""

import csv
import hashlib
import re
import unicodedata
from collections.abc import Mapping
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

from mailyield.llm.licence_texts import known_licences

# Word stems and phrases that the SPDX matching guidelines treat as equivalent.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https:": "http:",
    "judgement": "judgment",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
_PHRASE_VARIANTS = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}
# A phrase that wraps across two lines is normalized onto the second line.
_LINE_WRAPPED_PHRASE_VARIANTS = {
    variant.replace(" ", "\n"): f"\n{canonical}"
    for variant, canonical in _PHRASE_VARIANTS.items()
}
# Optional comment markers, then a copyright sign or "copyright" plus a sign, year or placeholder.
_COPYRIGHT_LINE = re.compile(
    r"[^\w©]*?(?:©|\(c\)\s*\d{4}|(?:copyright|copr\.)[\s:]*(?:©|\(c\)|\d{4}|[<\[{]))"
)
# The non-endorsement clause of the BSD licences includes the holder's name, which varies.
_NAMED_HOLDER = re.compile(
    r"(?s)neither\W+the\W+name\W+of\b.{1,120}?\bnor(?=\W+the\W+names\b)"
)
ALL_RIGHTS_RESERVED = "all rights reserved "
_WORD = re.compile(r"[^\W_]+")
PREFIX_CHARS = 8
# Headings that mark the end of the title and the start of the appendix in long licences.
_PREAMBLE = re.compile(r"^\s*Preamble\s*$", re.MULTILINE)
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


class KnownText(NamedTuple):
    """A licence identifier with the prefix, length and digest of its canonical text."""

    licence: str
    opening: str
    length: int
    digest: str

    @classmethod
    def of(cls, licence: str, text: str) -> "KnownText":
        """Build a catalogue entry from raw licence text."""
        canonical_text = canonicalize_text(text)
        return cls(
            licence,
            canonical_text[:PREFIX_CHARS],
            len(canonical_text),
            compute_digest(canonical_text),
        )


def canonicalize_lines(text: str) -> list[tuple[int, str]]:
    """Return (1-based line number, text plus a trailing space) per non-empty canonical line."""
    casefolded = _normalize_spellings(
        unicodedata.normalize("NFKC", text).casefold(), _SPELLING_VARIANTS
    )
    lines = (
        "" if _COPYRIGHT_LINE.match(line) else line for line in casefolded.splitlines()
    )
    words_only = "\n".join(" ".join(_WORD.findall(line)) for line in lines)
    normalized = _NAMED_HOLDER.sub(
        _normalize_holder,
        _normalize_spellings(
            words_only, _PHRASE_VARIANTS | _LINE_WRAPPED_PHRASE_VARIANTS
        ),
    )
    numbered_lines = enumerate(map(str.strip, normalized.split("\n")), 1)
    return [(line_number, f"{line} ") for line_number, line in numbered_lines if line]


def _normalize_holder(named: re.Match) -> str:
    return "neither the name of the copyright holder nor" + "\n" * named[0].count("\n")


def _normalize_spellings(text: str, replacements: Mapping[str, str]) -> str:
    for variant, canonical in replacements.items():
        text = text.replace(variant, canonical)
    return text


def canonicalize_text(text: str) -> str:
    """Return canonical text, dropping "All rights reserved" lines unless nothing else remains."""
    lines = [line for _, line in canonicalize_lines(text)]
    return "".join([line for line in lines if line != ALL_RIGHTS_RESERVED] or lines[:1])


def compute_digest(canonical_text: str) -> str:
    """Return the 128-bit BLAKE2 hex digest of the canonical text."""
    return hashlib.blake2b(canonical_text.encode(), digest_size=16).hexdigest()


def build_licence_variants(licence: str, text: str) -> list[KnownText]:
    """Build entries for a long licence in full and without its title, its appendix or both.

    The trimmed variants also match copies with a different steward address in those sections.
    """
    preamble = _PREAMBLE.search(text)
    starts = [0, preamble.start()] if preamble else [0]
    ends = list(accumulate(map(len, text.partition(_END_OF_TERMS))))
    variants = (
        KnownText.of(licence, text[start:end]) for start in starts for end in ends
    )
    return list(dict.fromkeys(variants))


def default_catalogue() -> list[KnownText]:
    """Return entries for ``known_licences`` and precomputed variants of common long licences."""
    csv_text = (
        files(__package__)
        .joinpath("licences", "long_texts.csv")
        .read_text(encoding="utf-8")
    )
    return [
        *(KnownText.of(licence, text) for licence, text in known_licences()),
        *(
            KnownText(**row | {"length": int(row["length"])})
            for row in csv.DictReader(csv_text.splitlines())
        ),
    ]
