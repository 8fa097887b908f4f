"""Tests for language identification: held-out accuracy, false-positive correction, edge cases."""

import numpy as np
import pytest

from mailyield.llm import counting
from mailyield.llm.language import (
    LanguageFilterConfig,
    fit_language_filters,
    filter_by_language,
    predict_language,
)
from mailyield.llm.queries import predicted_languages
from mailyield.llm.tables import read
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

# Ten synthetic languages, too many for a one-byte bitmask. Adjacent ones share half their letters.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyz"[2 * n : 2 * n + 4] for n in range(10)
}
IDEOGRAPHS = "".join(map(chr, range(0x4E00, 0x5600)))


@pytest.fixture(scope="module")
def training(spark):
    texts = [generate_text(0, 3000, alphabet) for alphabet in ALPHABETS.values()]
    return make_documents(
        spark, [*texts, "ωωω", None], langs=[*ALPHABETS, None, "silent"]
    )


@pytest.fixture(scope="module")
def filters(training):
    return fit_language_filters(training)


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = read(spark, sample, "documents").select("doc_id", "lang")
    held_out = (
        predicted_languages(spark, sample)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(held_out) > 100 and all(0 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98


def test_distinguishes_similar_languages_using_full_text(filters):
    texts = [
        generate_text(1, 30, "yz") + " " + generate_text(2, 60, alphabet).upper()
        for alphabet in ALPHABETS.values()
    ]
    assert sorted(filters.languages) == [*ALPHABETS]
    assert filters.predict(texts)[0].to_pylist() == [*ALPHABETS]


def test_prediction_is_independent_of_other_rows_in_batch(filters):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["ab cd", "ef."]
    unbatched_shares = np.vstack([filters.shares([text]) for text in texts])
    np.testing.assert_array_equal(filters.shares(texts), unbatched_shares)


def test_scores_are_corrected_for_false_positives(training):
    undersized_filters = fit_language_filters(
        training, LanguageFilterConfig(slot_bits=10)
    )
    unknown_text = generate_text(3, 5000, IDEOGRAPHS)
    assert undersized_filters.false_positive_rates.min() > 0.3
    assert undersized_filters.shares([unknown_text]).max() < 0.03


def test_texts_without_letters_are_undetermined(spark, filters):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    predictions = [
        pred
        for _, pred in collect_rows(
            docs.select("doc_id", predict_language(spark, filters))
        )
    ]
    assert [n for n, pred in enumerate(predictions) if pred == ("und", 0.0)] == [
        0,
        1,
        2,
        4,
        5,
    ]
    assert all(predictions[n].lang_pred in ALPHABETS for n in (3, 6, 7))


def test_unknown_and_unwanted_languages_are_rejected(spark, filters):
    l0_text = generate_text(4, 20, ALPHABETS["l0"])
    l9_text = generate_text(4, 20, ALPHABETS["l9"])
    docs = make_documents(
        spark,
        [l0_text, l0_text, l9_text, "ωμέγα", "1", None],
        ids=[0, 0, None, 2, 3, 4],
    )
    assert collect_rows(filter_by_language(docs, filters), "doc_id") == [
        (None,),
        (0,),
        (0,),
    ]
    assert collect_rows(filter_by_language(docs, filters, wanted=["l9"]), "score") == [
        ("extra",)
    ]


def test_language_with_low_ngram_coverage_is_not_rejected(spark):
    docs = make_documents(
        spark, [generate_text(seed, 400, IDEOGRAPHS[:300]) for seed in range(200)]
    )
    sparse_filters = fit_language_filters(docs)
    assert (
        sparse_filters.coverage[0] < 0.3
        and filter_by_language(docs, sparse_filters).count() == 200
    )


def test_filters_fitted_without_labels_predict_undetermined_and_keep_texts_with_letters(
    spark,
):
    docs = make_documents(spark, ["word", "1"], langs=[None, None])
    empty_filters = fit_language_filters(docs)
    assert list(empty_filters.predict(["word"])[0]) == ["und"]
    assert collect_rows(filter_by_language(docs, empty_filters), "text") == [("word",)]


def test_fit_raises_on_too_many_languages(training, monkeypatch):
    monkeypatch.setattr(counting, "MAX_LANGUAGES", 9)
    with pytest.raises(ValueError, match="more than 9"):
        fit_language_filters(training)
