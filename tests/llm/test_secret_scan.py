"""Test secret spans against Python regexes, and randomness checks on keys and identifiers.

All passwords and keys in this file are synthetic test data.
"""

import hashlib
import math
import random
import re
from statistics import NormalDist

import pytest

from mailyield.llm.queries import secret_findings
from mailyield.llm.randomness import ENCODINGS, P_VALUE_COLUMNS, run_randomness_tests
from mailyield.llm.secret_scan import redact_secrets, find_secret_spans
from mailyield.sources.literals import create_literal_df
from tests.comparing import collect_rows
from tests.explaining import plan_of, written_frames
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *[
        "Password",
        "API_KEY",
        "apikey",
        "token",
        "to\u212aen",
        "=",
        " : ",
        '"',
        "'",
        "short",
    ],
    *[
        "AKIA",
        "0123456789ab",
        "ZXCVBNMQWERTY123",
        " ",
        "\n",
        "😀",
        "é",
        "secret=",
        "token: ",
    ],
]
WORDS = "get set user account name handler request default config table index value reader".split()


def brute_force(text: str) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = [
        sum(pattern_index == n for _, pattern_index, _ in spans) for n in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_pattern_spans_match_reference_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "😀 password=hunter22 " * 5000,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    with written_frames() as written_dfs:
        findings = secret_findings(spark, str(tmp_path))
    rows = collect_rows(findings)
    assert [row[1:5] for row in rows] == [brute_force(text or "") for text in texts]
    assert all(len(row[5].split(",")) == max(1, sum(row[1:4]) + row[6]) for row in rows)
    assert not any(
        re.search("Python|Arrow|Pandas", plan_of(df)) for df in [*written_dfs, findings]
    )


def test_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = [
        ("😀 Password = 'hunter22'", (1, 0, 0), "assign:2:22"),
        ("token=" + "0a1b2c" * 4, (1, 0, 1), "assign:0:30,hex:6:30"),
        ("api_key: AKIA" + "EXAMPLE0" * 2, (1, 1, 0), "assign:0:29,access:9:29"),
        ("password=short", (0, 0, 0), ""),
    ]
    docs = make_documents(spark, [text for text, *_ in cases])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row[1:6] for row in collect_rows(secret_findings(spark, str(tmp_path)))
    ] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for _, counts, spans in cases
    ]


def test_flags_random_keys_but_not_long_identifiers(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ENCODINGS.values()
        for length in (22, 40, 64)
        for _ in range(20)
    ]
    identifiers = [
        separator.join(map(convert_case, rng.choices(WORDS, k=count)))
        for separator, convert_case in [
            ("", str.lower),
            ("_", str.upper),
            ("/", str.lower),
            ("", str.title),
        ]
        for count in (5, 8, 12)
        for _ in range(30)
    ]
    docs = make_documents(spark, [f"see {token}." for token in keys + identifiers])
    flagged_ids = {
        doc_id for (doc_id,) in collect_rows(find_secret_spans(docs), "doc_id")
    }
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) > 0.96 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) < 0.05 * len(identifiers)


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = [
        "0f" * 16,
        "0123456789abcdef" * 4,
        "3b91c7e05fa4d826",
        "no space",
        "a",
        None,
    ]
    tokens_df = create_literal_df(spark, enumerate(tokens), "n int, token string")
    results = run_randomness_tests(tokens_df, "token").orderBy("n").collect()
    alternating, sequential, shuffled, *skipped = results
    assert max(alternating.p_symbols, alternating.p_runs, alternating.p_serial) < 1e-6
    assert sequential.p_symbols > 0.99 and sequential.p_serial < 1e-6
    assert shuffled.encoding == "hex" and shuffled.p_value > 0.05
    high_bits = [symbol >= "8" for symbol in tokens[2]]
    transitions = sum(a != b for a, b in zip(high_bits, high_bits[1:], strict=False))
    expected = 2 * NormalDist().cdf(-abs(transitions - 7.5) / math.sqrt(15 / 4))
    assert shuffled.p_runs == pytest.approx(expected, rel=0.005)
    assert all(
        row[name] is None for row in skipped for name in (*P_VALUE_COLUMNS, "p_value")
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        "😀 token='" + "0a1b2c3d4e5f" * 3 + "' and passwd: é passwd: letmein",
        "AKIA" + "EXAMPLE0" * 2,
        "é password=hunter22 " * 3000,
        *["clean", "clean", None, "secret=nameless"],
    ]
    docs = make_documents(spark, texts, ids=[0, 1, 2, 3, 3, 4, None])
    redacted = redact_secrets(docs, mask="#", length="size")
    assert redacted.dtypes == docs.dtypes
    assert collect_rows(redacted, "doc_id", "text", "size", "tail") == [
        (0, "😀 token='#' and passwd: é passwd: #", "35", "extra"),
        (1, "#", "1", "extra"),
        (2, "é password=# " * 3000, "39000", "extra"),
        (3, "clean", "extra", "extra"),
        (4, None, "extra", "extra"),
    ]


def test_empty_input_returns_no_secret_spans(spark):
    assert collect_rows(find_secret_spans(make_documents(spark, []))) == []
