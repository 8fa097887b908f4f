"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are stored together, with one bit per language in every slot, so a few lookups return a bitmask of
all languages containing an n-gram. Counting each language's hits over a text and correcting for its
filter's false positive rate estimates the fraction of the text that the language covers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.llm.arrays import Ragged, generate_hash_multipliers
from mailyield.llm.counting import count_by_language, language_totals
from mailyield.llm.tasks import Columns, apply_text_udf
from mailyield.llm.words import (
    SPACE,
    CharacterClass,
    classify_code_points,
    code_points,
    iter_shingle_chunks,
)
from mailyield.sources.literals import create_literal_df
from mailyield.sources.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.3

# Row m holds the eight bits of the mask m.
_MASK_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


@dataclass(frozen=True)
class LanguageFilterConfig:
    """Settings for n-gram selection and Bloom filter size.

    Attributes:
        orders: n-gram lengths. Short n-grams help with scripts that have many characters.
        min_rate: minimum relative frequency of an n-gram within a language. Its inverse bounds the
            number of n-grams per filter, regardless of corpus size.
        min_share: minimum ratio of an n-gram's rate to its highest rate in any language. This
            excludes n-grams from sources such as foreign-language quotations.
        slot_bits: base-2 logarithm of the number of bits per filter.
        probes: number of hash functions.
    """

    orders: tuple[int, ...] = (2, 4)
    min_rate: float = 1e-5
    min_share: float = 0.25
    slot_bits: int = 19
    probes: int = 2

    def ngrams(self, texts: Sequence[str]) -> Iterator[Ragged]:
        """Yield n-grams of the normalized texts in bounded chunks; texts with no letters have none."""
        normalized = _normalize_texts(texts)
        for order in self.orders:
            yield from iter_shingle_chunks(normalized, order)

    def slots(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot indices of the n-grams for each hash function."""
        for multiplier in generate_hash_multipliers(self.probes):
            yield ((ngrams * multiplier) >> (64 - self.slot_bits)).view(np.int64)


DEFAULT_FILTER_CONFIG = LanguageFilterConfig()


def _normalize_texts(texts: Sequence[str]) -> Ragged:
    """Return each text's lowercased words, separated and surrounded by single spaces."""
    codes = code_points([" " + text.lower() for text in texts])
    char_classes = classify_code_points(codes)
    is_separator = char_classes > CharacterClass.ACCENT.value
    drop_mask = is_separator & np.roll(is_separator, 1)
    drop_mask[codes.offsets[:-1]] = False
    drop_mask |= np.repeat(
        codes.count(char_classes < CharacterClass.ACCENT.value) == 0, codes.sizes
    )
    normalized = codes.drop(drop_mask)
    normalized.values[is_separator[~drop_mask]] = SPACE
    return normalized


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``masks[p, slot]`` holds the bits for languages 8p to 8p + 7.

    ``coverage`` is the fraction of each language's training n-grams covered by its filter. It is
    low for scripts with thousands of characters, where most longer n-grams are rare.
    """

    shape: LanguageFilterConfig
    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    coverage: np.ndarray

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams in each filter, or NaN if it has none."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams in self.shape.ngrams(texts):
            probed_masks = [
                self.masks.take(slots, axis=1)
                for slots in self.shape.slots(ngrams.values)
            ]
            for plane, masks in enumerate(np.bitwise_and.reduce(probed_masks)):
                hits[:, plane] += (
                    Ragged(masks, ngrams.offsets).histograms(256) @ _MASK_BITS
                )
            totals[:, 0] += ngrams.sizes
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = hits / np.where(totals > 0, totals, np.nan)
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def predict(self, texts: Sequence[str]) -> Columns:
        """Return each text's top language by n-gram share, scored as share divided by coverage."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        shares = self.shares(texts)
        best_indices = shares.argmax(axis=1)
        scores = np.minimum(shares.max(axis=1) / self.coverage[best_indices], 1)
        labels = pc.if_else(
            np.isnan(scores), UNDETERMINED, pa.array(self.languages).take(best_indices)
        )
        return labels, np.nan_to_num(scores)


def fit_language_filters(
    docs: DataFrame, config: LanguageFilterConfig = DEFAULT_FILTER_CONFIG
) -> LanguageFilters:
    """Fit the filters on the text of all rows with a non-null ``lang``, including duplicates."""

    def extract_features(texts: Sequence[str]) -> Iterator[np.ndarray]:
        return (chunk.values for chunk in config.ngrams(texts))

    counts = materialize(count_by_language(docs, extract_features))
    totals = language_totals(counts)
    totals_df = create_literal_df(
        docs.sparkSession, totals.items(), "lang string, total long"
    )
    selected_ngrams = (
        counts.join(F.broadcast(totals_df), "lang")
        .withColumn("rate", F.col("count") / F.col("total"))
        .filter(F.col("rate") >= config.min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("feature")))
        .filter(F.col("rate") >= config.min_share * F.col("highest"))
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**config.slot_bits, bool)
        for slots in config.slots(ngrams["feature"].to_numpy().view(np.uint64)):
            bits[slots] = True
        packed_bits = np.packbits(bits).tobytes()
        covered_count = pc.sum(ngrams["count"]).as_py()
        return pa.table(
            {
                "lang": ngrams["lang"][:1],
                "bits": [packed_bits],
                "covered": [covered_count],
            }
        )

    by_language = selected_ngrams.select("lang", "feature", "count").groupBy("lang")
    filters_df = by_language.applyInArrow(
        build_filter, "lang string, bits binary, covered long"
    )
    filters = {row.lang: row for row in filters_df.collect()}
    languages = [lang for lang in totals if lang in filters]
    masks = np.zeros((-(-len(languages) // 8), 2**config.slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, lang in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(filters[lang].bits, np.uint8))
        masks[lang_idx // 8] |= bits << (7 - lang_idx % 8)
        fill_ratios[lang_idx] = bits.mean()
    coverage = np.array([filters[lang].covered / totals[lang] for lang in languages])
    return LanguageFilters(
        config, languages, masks, fill_ratios**config.probes, coverage
    )


def predict_language(
    spark: SparkSession, filters: LanguageFilters, text_col: str = "text"
) -> Column:
    """Return a struct column of ``lang_pred`` and ``score`` (0 to 1), based only on the full text.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if no language
    was fitted. Ties go to the language with the most training text. The column can be used on any
    DataFrame under any alias, and scores each row independently, including duplicates.
    """
    broadcast_filters = spark.sparkContext.broadcast(filters)
    schema = "lang_pred string, score double"
    return apply_text_udf(
        spark, lambda texts: broadcast_filters.value.predict(texts), schema, text_col
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``.

    Rows are evaluated independently, including duplicates. If no language was fitted, there is
    nothing to score against, so every text containing a letter is kept.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, filters)
    languages = filters.languages if wanted is None else list(wanted)
    return docs.filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )
