"""Long texts are processed in blocks to bound memory usage without affecting results."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailyield.llm import arrays
from mailyield.llm.arrays import Ragged
from mailyield.llm.language import LanguageFilterConfig
from mailyield.llm.words import (
    CharacterClass,
    classify_code_points,
    code_points,
    hash_alphanumeric_tokens,
    hash_shingles,
    hash_whitespace_tokens,
)
from tests.llm.corpus import generate_text


def compute_text_features(texts):
    codes = code_points(texts)
    features = [
        hash_whitespace_tokens(texts),
        hash_alphanumeric_tokens(texts),
        hash_shingles(hash_whitespace_tokens(texts), 3),
        Ragged.joined(LanguageFilterConfig(orders=(4,)).ngrams(texts)),
        Ragged(classify_code_points(codes), codes.offsets).histograms(
            len(CharacterClass)
        ),
    ]
    return [[row.tolist() for row in feature] for feature in features]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aAbé漢1. \n", max_size=24), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_results_are_independent_of_block_size(texts, block_size):
    expected = compute_text_features(texts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "BLOCK_VALUES", block_size)
        assert compute_text_features(texts) == expected


def count_ngrams(texts):
    return sum(part.sizes for part in LanguageFilterConfig().ngrams(texts))


def count_shingles(texts):
    return hash_shingles(hash_whitespace_tokens(texts), 5).sizes


@pytest.mark.parametrize("count", [count_ngrams, count_shingles])
@pytest.mark.parametrize("gap", [" ", ""], ids=["prose", "one word"])
def test_peak_memory_per_character_is_bounded(count, gap):
    text = generate_text(0, 2000).replace(" ", gap) * 1000
    count(["fills the caches"])
    tracemalloc.start()
    try:
        assert np.all(count([text]) > 0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * len(text)
