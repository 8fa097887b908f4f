"""Quality rules based on repetition counts and distribution distance from reference prose.

A document's character class and common word histograms are compared with each language's using the
Jensen-Shannon distance (0 to 1). The nearest language is used, so missing or incorrect labels do
not affect the result. Sampling noise inflates the distance for short texts, so each check requires
a minimum length and widens its threshold to allow for the expected noise.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.llm.arrays import Ragged, blocks, find_sorted_indices, mix64
from mailyield.llm.counting import count_by_language, language_totals
from mailyield.llm.tasks import Columns, apply_text_udf
from mailyield.llm.words import (
    CharacterClass,
    classify_code_points,
    code_points,
    hash_runs,
    is_ascii_whitespace,
    hash_alphanumeric_tokens,
)
from mailyield.sources.scratch import materialize_all

SYMBOLS = "#*$%&|<>"
_ASCII_WHITESPACE = " \t\n\v\f\r"
_REPEAT_WINDOW = 3
_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean,
    nearest_lang string, class_distance double, word_distance double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: minimum word count to pass the base rules.
        max_repeat_percent: maximum percentage of words in repeated trigrams to pass the base rules.
        max_class_distance: character class distance threshold for long texts.
        max_word_distance: common word distance threshold for long texts.
        guard_chars: minimum character count to run the character class check.
        guard_words: minimum word count to run the common word check.
        noise_margin: extra tolerance, as a multiple of the divergence expected from sampling.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.175
    max_word_distance: float = 0.33
    guard_chars: int = 100
    guard_words: int = 40
    noise_margin: float = 1.5


DEFAULT_RULES = QualityRules()


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's character class and common word frequencies, with a last bin for other words."""

    lang: str
    class_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


def fit_references(
    trusted_docs: DataFrame, num_common_words: int = 24
) -> list[ReferenceDistribution]:
    """Fit one reference distribution per non-null ``lang`` whose documents contain words."""

    def extract_char_classes(texts: Sequence[str]) -> Iterator[np.ndarray]:
        char_classes = classify_code_points(code_points(texts))
        return (
            char_classes[block].astype(np.int64) for block in blocks(len(char_classes))
        )

    class_counts, word_counts = materialize_all(
        count_by_language(trusted_docs, extract_char_classes),
        count_by_language(
            trusted_docs, lambda texts: [hash_alphanumeric_tokens(texts).values]
        ),
    )
    char_totals = language_totals(class_counts)
    word_totals = language_totals(word_counts)
    class_shares = {lang: np.zeros(len(CharacterClass)) for lang in char_totals}
    for lang, char_class, count in class_counts.collect():
        class_shares[lang][char_class] = count / char_totals[lang]

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "feature")
    ranked_words = word_counts.withColumn("rank", F.row_number().over(frequency_window))
    word_shares = {lang: {} for lang in word_totals}
    for lang, word, count, _ in sorted(
        ranked_words.where(F.col("rank") <= num_common_words).collect()
    ):
        word_shares[lang][word] = count / word_totals[lang]
    return [
        ReferenceDistribution(
            lang,
            class_shares[lang],
            np.array([*shares], np.int64),
            np.array([*shares.values(), max(0.0, 1 - sum(shares.values()))]),
        )
        for lang, shares in word_shares.items()
    ]


def assess_quality(
    spark: SparkSession,
    references: Sequence[ReferenceDistribution],
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
) -> Column:
    """Return a struct column of counts, pass/fail flags and distances over each full text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts characters in ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that repeat an earlier
    one, and ``n_repeat_words`` counts words in repeated trigrams. Null text has zero words. If the
    text is too short for a check or there are no references, the distance is null and the check
    passes. Ties for the nearest language go to the first reference. The column can be used on any
    DataFrame under any alias, and evaluates each row independently, including duplicates.
    """
    return apply_text_udf(
        spark,
        lambda texts: _assess_texts(texts, references, rules),
        _QUALITY_SCHEMA,
        text,
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of counts to the reference."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((shares + reference) / 2)
        - (_entropy(shares) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _assess_texts(
    texts: Sequence[str],
    references: Sequence[ReferenceDistribution],
    rules: QualityRules,
) -> Columns:
    char_codes = code_points(texts)
    is_word_char = ~is_ascii_whitespace(char_codes)
    words = hash_runs(char_codes, is_word_char)
    repeat_counts = _count_repeated_words(words)
    too_repetitive = 100 * repeat_counts > rules.max_repeat_percent * words.sizes
    base_failed = (words.sizes < rules.min_words) | too_repetitive
    is_outlier, *nearest_lang_columns = _compare_to_references(
        texts, char_codes, references, rules
    )
    return (
        words.sizes,
        char_codes.count(is_word_char),
        [sum(map(text.count, SYMBOLS)) for text in texts],
        [*map(_count_duplicate_lines, texts)],
        repeat_counts,
        base_failed,
        ~base_failed & ~is_outlier,
        *nearest_lang_columns,
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_ASCII_WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    doc_indices = words.owners()
    starts = np.flatnonzero(
        doc_indices[: 1 - _REPEAT_WINDOW] == doc_indices[_REPEAT_WINDOW - 1 :]
    )
    ngram_hashes = doc_indices[starts].view(np.uint64)
    for offset in range(_REPEAT_WINDOW):
        ngram_hashes = mix64(ngram_hashes + words.values[starts + offset])
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        starts[sort_order[np.r_[duplicate_indices, duplicate_indices + 1]]][:, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return words.count(is_repeated)


def _compare_to_references(
    texts: Sequence[str],
    char_codes: Ragged,
    references: Sequence[ReferenceDistribution],
    rules: QualityRules,
) -> Columns:
    """Flag texts too far from every language; also return the nearest and both distances to it."""
    if not references:
        return np.zeros(len(texts), bool), *[[None] * len(texts)] * 3

    def compute_distances(
        counts: np.ndarray, shares: np.ndarray, threshold: float, min_size: int
    ) -> np.ndarray:
        """Return distances and their ratios to the adjusted threshold; NaN below ``min_size``."""
        sizes = counts.sum(axis=1)
        distances = np.where(
            sizes >= max(min_size, 1), jensen_shannon(counts, shares), np.nan
        )
        sampling_noise = (len(shares) - 1) / (8 * math.log(2) * np.maximum(sizes, 1))
        return np.array(
            [
                distances,
                distances / np.sqrt(threshold**2 + rules.noise_margin * sampling_noise),
            ]
        )

    class_counts = Ragged(
        classify_code_points(char_codes), char_codes.offsets
    ).histograms(len(CharacterClass))
    words = hash_alphanumeric_tokens(texts)
    vocabulary = np.unique(np.concatenate([ref.common_words for ref in references]))
    vocab_indices = find_sorted_indices(vocabulary, words.values.view(np.int64))
    vocab_counts = (
        Ragged(vocab_indices, words.offsets)
        .drop(vocab_indices < 0)
        .histograms(len(vocabulary))
    )

    scores = []
    for reference in references:
        common_counts = vocab_counts[
            :, find_sorted_indices(vocabulary, reference.common_words)
        ]
        word_counts = np.column_stack(
            [common_counts, words.sizes - common_counts.sum(axis=1)]
        )
        class_args = (
            class_counts,
            reference.class_shares,
            rules.max_class_distance,
            rules.guard_chars,
        )
        word_args = (
            word_counts,
            reference.word_shares,
            rules.max_word_distance,
            rules.guard_words,
        )
        scores.append([compute_distances(*class_args), compute_distances(*word_args)])
    distances, raw_ratios = np.moveaxis(np.array(scores), 2, 0)
    ratios = np.nan_to_num(raw_ratios)
    # Prefer languages within both thresholds, then the lowest total distance-to-threshold ratio.
    exceeds_threshold = ratios.max(axis=1) > 1
    nearest_indices = np.lexsort([ratios.sum(axis=1), exceeds_threshold], axis=0)[0]
    nearest_distances = distances[nearest_indices, :, np.arange(len(texts))].T
    nearest_langs = pa.array([ref.lang for ref in references]).take(nearest_indices)
    checks_skipped = pa.array(np.isnan(nearest_distances).all(axis=0))
    return (
        exceeds_threshold.all(axis=0),
        pc.if_else(checks_skipped, None, nearest_langs),
        *(pa.array(column, from_pandas=True) for column in nearest_distances),
    )
