"""Tests for the containment search against a brute-force comparison of all document-item pairs."""

import re

import pytest

from mailyield.llm.decontamination import (
    INDEX_BYTES,
    find_benchmark_leaks,
    drop_contaminated,
)
from mailyield.sources.literals import create_literal_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    generate_text,
    get_shingles,
    add_conflicting_columns,
)

# Synthetic benchmark items ranging from three words to several hundred.
BENCHMARK_ITEMS = [
    generate_text(size, size) for size in (3, 5, 6, 9, 14, 20, 37, 60, 300)
]


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def brute_force(texts, items) -> list[tuple]:
    leaks = []
    for item_id, item in items:
        words = re.findall(r"[^\W_]+", (item or "").casefold())
        width = min(5, len(words))
        item_shingles = get_shingles(words, width)
        for doc_id, text in enumerate(texts):
            doc_shingles = get_shingles(
                re.findall(r"[^\W_]+", (text or "").casefold()), width
            )
            if item_shingles and 2 * len(item_shingles & doc_shingles) >= len(
                item_shingles
            ):
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        len(item_shingles & doc_shingles),
                    )
                )
    return sorted(leaks)


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 30_000])
def test_leaks_match_brute_force(spark, index_bytes):
    filler = generate_text(1000, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        filler,
        f"{generate_text(1001, 40_000)} {BENCHMARK_ITEMS[4]}",
    ]
    for item in BENCHMARK_ITEMS:
        words = item.split()
        midpoint = len(words) // 2
        texts += [
            item,
            f"{filler} “{item.upper().replace(' ', ', ')}” {filler}",
            f"{filler} {mutate_text(item, 0, 1 + len(words) // 12)}",
            " ".join([*words[:midpoint], filler, *words[midpoint:]]),
            *(" ".join([filler, *words[: midpoint + extra]]) for extra in (1, 2, 3)),
        ]
    items = list(enumerate([*BENCHMARK_ITEMS, None, "", "?!", BENCHMARK_ITEMS[5]]))
    leaks = find_benchmark_leaks(
        make_documents(spark, texts),
        make_benchmark_df(spark, items + items[:3]),
        index_bytes=index_bytes,
    )
    assert collect_rows(leaks.drop("containment")) == brute_force(texts, items)


def test_clean_documents_are_deduplicated_and_keep_all_columns(spark):
    docs = make_documents(
        spark,
        [BENCHMARK_ITEMS[5], "clean", "clean", None, "nameless"],
        ids=[0, 1, 1, 2, None],
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, BENCHMARK_ITEMS[5])])
    )
    assert clean_docs.columns == docs.columns
    assert collect_rows(clean_docs, "doc_id", "text") == [(1, "clean"), (2, None)]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        collect_rows(
            find_benchmark_leaks(
                make_documents(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
            )
        )
        == []
    )
    assert (
        collect_rows(
            find_benchmark_leaks(
                make_documents(spark, []),
                make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
            )
        )
        == []
    )
