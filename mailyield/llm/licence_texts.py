"""Published texts and common notices for the licences in the default catalogue.

The files in ``licences`` are reference data for the scanner, not this library's licence terms.
Long licences, such as the GPL, are stored there only as digests, in ``long_texts.csv``.
"""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Phrase fragments that precede the licence name in a notice.
_SUBJECTS = ["", "this work is", "this file is", "this project is", "this software is"]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "a", "the", "the terms of the"]

# Licence families as (SPDX identifier prefix, full name, versions).
_VERSIONED_LICENCES = [
    ("Apache", "Apache License", ["2.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("CC0", "Creative Commons Zero", ["1.0"]),
]
_UNVERSIONED_LICENCES = [
    "MIT",
    "ISC",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "Unlicense",
    "Zlib",
]
# Optional Creative Commons terms, mapped to their full names.
_COMMERCE_TERMS = {"": "", "-NC": "-NonCommercial"}
_REUSE_TERMS = {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives"}


def known_licences() -> list[tuple[str, str]]:
    """Return (SPDX-style identifier, text) pairs for the built-in licence texts and notices."""
    all_rights_reserved = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")
    return [all_rights_reserved, *_load_licence_texts(), *_generate_notices()]


def _load_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield each text in the ``licences`` folder, with and without a title and clause numbers."""
    paths = sorted(
        (files(__package__) / "licences").iterdir(), key=lambda entry: entry.name
    )
    for path in (entry for entry in paths if entry.name.endswith(".txt")):
        licence, text = path.name.removesuffix(".txt"), path.read_text(encoding="utf-8")
        titles = ["", f"{licence} License", f"The {licence} License ({licence})"]
        bodies = dict.fromkeys([text, re.sub(r"(?m)^\d\. ", "", text)])
        yield from ((licence, "\n".join(parts)) for parts in product(titles, bodies))


def _generate_notices() -> Iterator[tuple[str, str]]:
    for licence, names in _iter_licence_names():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for parts in product(
            _SUBJECTS, _VERBS, _ARTICLES, [licence, f"{licence} License", *names]
        ):
            yield licence, " ".join(parts)


def _iter_licence_names() -> Iterator[tuple[str, list[str]]]:
    cc_licences = [
        (
            f"CC-BY{commerce_code}{reuse_code}",
            f"Creative Commons Attribution{commerce_name}{reuse_name}",
            ["3.0", "4.0"],
        )
        for (commerce_code, commerce_name), (reuse_code, reuse_name) in product(
            _COMMERCE_TERMS.items(), _REUSE_TERMS.items()
        )
    ]
    yield from ((licence, []) for licence in _UNVERSIONED_LICENCES)
    for family, name, versions in _VERSIONED_LICENCES:
        for version in versions:
            version_variants = product(
                ["", "version"], sorted({version, version.removesuffix(".0")})
            )
            yield f"{family}-{version}", [
                f"{name} {prefix} {number}" for prefix, number in version_variants
            ]
    for family, name, versions in cc_licences:
        for version in versions:
            suffixes = ["", "License", "International License"]
            yield f"{family}-{version}", [
                f"{name} {version} {suffix}" for suffix in suffixes
            ]
