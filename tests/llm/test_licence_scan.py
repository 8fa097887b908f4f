"""Tests that licence detection ignores formatting but does not match modified terms.

The copyright holders and custom licences are fictional.
"""

import re
import textwrap
from importlib import metadata

from mailyield.llm.licence_digests import (
    KnownText,
    canonicalize_text,
    default_catalogue,
    build_licence_variants,
)
from mailyield.llm.licence_scan import scan_licences
from mailyield.llm.licence_texts import known_licences
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

MIT = next(text for licence, text in known_licences() if licence == "MIT").strip()
BSD = next(
    text for licence, text in known_licences() if licence == "BSD-3-Clause"
).strip()


def test_matches_reformatted_but_not_reworded_licences(spark):
    commented = textwrap.indent(textwrap.fill(MIT, 30), " * ")
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    reserved_id = "LicenseRef-All-Rights-Reserved"
    cases = {
        f"MIT License\r\n\r\nCopyright (c) 2020 Ann Example\r\n\r\n{MIT}": (
            "MIT",
            1,
            True,
            "MIT",
        ),
        f"© Example Ltd\n{respelled.upper()}": ("MIT", 2, True, "MIT"),
        f"code()\n/*\n{commented}\n */\n{generate_text(0, 30_000)}": (
            "MIT",
            3,
            False,
            "MIT",
        ),
        f"All rights reserved.\n{MIT}": ("MIT", 2, True, f"{reserved_id},MIT"),
        "all rights reserved": (reserved_id, 1, True, reserved_id),
        "text\nLicensed under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0",
            2,
            False,
            "CC-BY-NC-4.0",
        ),
        "# SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: ISC": (
            ("MIT", 1, False, "ISC,MIT")
        ),
        MIT.replace("free of charge", "for a fee"): (None, None, False, ""),
        MIT + " Only for good.": (None, None, False, ""),
        "This is not released under the MIT License.": (None, None, False, ""),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, None, False, "")),
    }
    actual = collect_rows(scan_licences(make_documents(spark, list(cases))))
    assert [row[2:] for row in actual] == list(cases.values())


def test_ignores_bullets_and_copyright_holder_name(spark):
    bsd_with_holder = BSD.replace(
        "name of the copyright holder", "name of Example\nWidgets, Inc."
    )
    texts = [
        re.sub(r"\d\.", "*", bsd_with_holder),
        bsd_with_holder.replace("may be used", "must be used"),
    ]
    actual = collect_rows(
        scan_licences(make_documents(spark, texts)), "doc_id", "licence"
    )
    assert actual == [(0, "BSD-3-Clause"), (1, None)]


def test_canonicalizes_equivalent_phrases_across_line_breaks():
    text = (
        "The copyright owner may sub-license it for non-commercial use at ten per cent"
    )
    canonical_forms = {
        canonicalize_text(textwrap.fill(text, width)) for width in range(11, len(text))
    }
    assert canonical_forms == {canonicalize_text(text)}


def test_handles_custom_licences_and_duplicate_rows(spark):
    custom_licences = [("First", "Use it."), ("Second", "USE IT!"), ("Blank", "...")]
    docs = make_documents(
        spark, ["use it", "use it", "Use it\nas you like", "x"], ids=[1, 1, 2, None]
    )
    actual = collect_rows(
        scan_licences(docs, custom_licences), "doc_id", "licence", "is_entire_text"
    )
    assert actual == [(1, "First", True), (2, "First", False)]


def test_detects_long_licence_by_digest_alone(spark):
    licence_path = next(
        path for path in metadata.files("pyarrow") if path.name == "LICENSE.txt"
    )
    bundled_text = licence_path.read_text(encoding="utf-8")
    terms = "".join(bundled_text.partition("END OF TERMS AND CONDITIONS")[:2])
    full_licence = "".join(bundled_text.partition("limitations under the License.")[:2])
    texts = [
        full_licence,
        terms,
        textwrap.fill(terms, 200),
        bundled_text,
        terms.replace("perpetual", "yearly"),
    ]
    actual = collect_rows(
        scan_licences(make_documents(spark, texts)),
        "doc_id",
        "licence",
        "is_entire_text",
    )
    expected = [("Apache-2.0", True)] * 3 + [("Apache-2.0", False), (None, False)]
    assert [row[1:] for row in actual] == expected


def test_builds_licence_variants_with_and_without_title_and_appendix():
    title = "House Licence\n1 Example Road\n"
    appendix = "\nHow to apply it."
    terms = "Preamble\nShare it.\n"
    end_marker = "END OF TERMS AND CONDITIONS"
    variants = [
        prefix + terms + suffix
        for prefix in (title, "")
        for suffix in ("", end_marker, end_marker + appendix)
    ]
    expected = [KnownText.of("House", variant) for variant in variants]
    assert (
        build_licence_variants("House", title + terms + end_marker + appendix)
        == expected
    )
    assert build_licence_variants("House", title) == [KnownText.of("House", title)]


def test_each_digest_maps_to_one_licence():
    digest_licence_pairs = {
        (entry.digest, entry.licence) for entry in default_catalogue()
    }
    assert len(digest_licence_pairs) == len(dict(digest_licence_pairs))


def test_empty_input_returns_no_licences(spark):
    assert collect_rows(scan_licences(make_documents(spark, []))) == []
