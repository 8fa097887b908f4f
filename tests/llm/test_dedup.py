"""Tests for near-duplicate grouping against brute force, and for HyperMinHash estimates."""

from itertools import combinations

import numpy as np
import pytest

from mailyield.llm import dedup, hyperminhash
from mailyield.llm.arrays import Ragged, generate_hash_multipliers, sizes_to_offsets
from mailyield.sources.literals import create_literal_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    generate_text,
    get_shingles,
    split_words,
)


def brute_force(texts) -> list[tuple]:
    shingles = [
        get_shingles(split_words((text or "").encode().lower().decode()))
        for text in texts
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def sketches(hash_sets) -> np.ndarray:
    return hyperminhash.compute_sketches(
        Ragged(np.concatenate(hash_sets), sizes_to_offsets([*map(len, hash_sets)]))
    )


def test_groups_match_brute_force_with_fewer_comparisons(spark, monkeypatch):
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    long_text = generate_text(3, 30_000)
    chain_words = generate_text(4, 400).split()
    short_text = generate_text(5, 8)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Two words", "two\nWORDS", "two words more", "É", "é"],
        # A Jaccard similarity of 3/4 exactly meets the threshold; 2/3 falls below it.
        *(short_text.rsplit(" ", num_dropped)[0] for num_dropped in range(3)),
        *(mutate_text(base_text, seed, 1 + seed % 5) for seed in range(300)),
        *(
            f"{boilerplate} {generate_text(seed, 10 + seed % 30)}"
            for seed in range(1000, 1300)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *[generate_text(6, 50)] * 300,
        *[long_text, mutate_text(long_text, 0, 500)],
    ]
    pair_counts = []
    original_links = dedup._Judge.links

    def counting_links(self, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(self, pairs)

    monkeypatch.setattr(dedup._Judge, "links", counting_links)
    assert collect_rows(
        dedup.find_near_duplicate_groups(make_documents(spark, texts))
    ) == brute_force(texts)
    assert sum(pair_counts) < 20 * len(texts)


def test_later_passes_find_edges_missed_by_first_pass(spark, monkeypatch, as_if_large):
    base_text = generate_text(1, 120)
    texts = [mutate_text(base_text, seed, 3) for seed in range(40)]
    calls, original_links = [], dedup._Judge.links

    def skip_first_pass(self, pairs):
        calls.append(pairs)
        return (
            original_links(self, pairs)
            if calls[1:]
            else create_literal_df(spark, [], "a long, b long")
        )

    monkeypatch.setattr(dedup._Judge, "links", skip_first_pass)
    monkeypatch.setattr(dedup, "_BLOCK_MEMBERS", 2)
    expected = brute_force(texts)
    assert (
        collect_rows(dedup.find_near_duplicate_groups(make_documents(spark, texts)))
        == expected
    )
    assert len(calls) > 2 and not all(is_canonical for *_, is_canonical in expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_rows(dedup.find_near_duplicate_groups(make_documents(spark, []))) == []
    )


def test_register_encodes_leading_zeros_and_mantissa():
    value = int("0001" + "1100000001" + "1" * 38, 2)
    assert hyperminhash.compress(np.array([value], np.uint64)).tolist() == [
        3 << 10 | 0b1100000001
    ]


@pytest.mark.parametrize("size", [4, 40, 400, 4000])
def test_estimates_are_unbiased_and_similar_pairs_share_a_band(size):
    hash_sets = [generate_hash_multipliers(size, trial * size) for trial in range(200)]
    left = sketches(hash_sets)
    right = sketches([hashes[size // 4 :] for hashes in hash_sets])
    sizes = np.full(200, size)
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes * 3 // 4)
    assert estimates.mean() == pytest.approx(0.75, abs=0.006)
    assert estimates.min() >= hyperminhash.jaccard_lower_bound(0.75, 2e-6)
    assert hyperminhash.choose_band_size(0.75, 2e-6) == 5
    assert (left == right)[:, :255].reshape(200, 51, 5).all(axis=2).any(axis=1).all()


def test_collision_rate_matches_observed_rate_for_disjoint_sets():
    registers = sketches(
        [generate_hash_multipliers(3000, n * 3000) for n in range(200)]
    )
    observed = np.mean(
        [(registers[:-offset] == registers[offset:]).mean() for offset in range(1, 100)]
    )
    expected = hyperminhash.collision_rate(np.array([3000]), np.array([3000]))[0]
    assert observed == pytest.approx(expected, rel=0.2)
