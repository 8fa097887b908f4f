"""Test quality metrics against a pure Python reference and verdicts against held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailyield.llm.quality import (
    QualityRules,
    fit_references,
    jensen_shannon,
    assess_quality,
)
from mailyield.llm.tables import read
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, split_words


def collect_verdicts(spark, docs, references, rules=QualityRules()):
    assessed_df = docs.select(
        "doc_id", assess_quality(spark, references, rules).alias("verdict")
    )
    return [row.verdict for row in assessed_df.orderBy("doc_id").collect()]


def brute_force(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "a b c",
            "a b c",
            "a a a a",
            "A b c a b c",
            "x\n \n \nx\nx\r\n<#>",
            "a\u00a0b c",
        ],
        *(generate_text(num_words, num_words) for num_words in (49, 50, 40_000)),
        *(
            f"{generate_text(1, 25)}\n{generate_text(2, num_words)}\n{generate_text(1, 25)}"
            for num_words in (49, 50)
        ),
        *(generate_text(seed, 300, "ab").replace("aaa ", "\n") for seed in range(20)),
    ]
    verdicts = collect_verdicts(spark, make_documents(spark, texts), [])
    assert [verdict[:6] for verdict in verdicts] == [
        brute_force(text or "") for text in texts
    ]
    assert all(
        verdict.kept != verdict.base_failed and verdict.word_distance is None
        for verdict in verdicts
    )


def test_verdicts_match_held_out_labels(spark, sample):
    labelled_df = read(spark, sample, "documents").join(
        read(spark, sample, "labels"), "doc_id"
    )
    references = fit_references(labelled_df.filter("quality = 1 AND doc_id % 2 = 0"))
    assessed_df = labelled_df.filter("doc_id % 2 = 1").withColumn(
        "verdict", assess_quality(spark, references)
    )
    by_label = assessed_df.filter("NOT verdict.base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(F.avg(F.col("verdict.kept").cast("int"))).collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_character_class_and_word_histograms_detect_different_anomalies(spark):
    def make_sentence(seed, num_words):
        return " ".join(
            f"the {word} of" for word in generate_text(seed, num_words).split()
        )

    reference_docs = make_documents(
        spark, [make_sentence(0, 3000), None, "x"], langs=["en", "fr", None]
    )
    references = fit_references(reference_docs)
    texts = [
        make_sentence(1, 100),
        make_sentence(1, 100).upper(),
        generate_text(1, 300),
        "TOO SHORT TO TELL",
    ]
    baseline, uppercase, word_list, short = collect_verdicts(
        spark,
        make_documents(spark, texts, langs=[None] * 4),
        references,
        QualityRules(min_words=1),
    )
    assert [reference.lang for reference in references] == ["en"]
    assert baseline.kept and baseline.nearest_lang == "en"
    assert not uppercase.kept and uppercase.word_distance == baseline.word_distance
    assert not word_list.kept and word_list.class_distance < 0.1
    assert short.kept and short[-3:] == (None, None, None)


def test_empty_input_returns_no_references_or_verdicts(spark):
    empty_df = make_documents(spark, [])
    assert collect_verdicts(spark, empty_df, fit_references(empty_df)) == []


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
