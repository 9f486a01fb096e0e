"""Tests for language identification on held-out texts in synthetic languages."""

import random

import pytest
from pyspark.sql import functions as F

from plantwatch.llm import language_id
from plantwatch.llm.language_id import (
    drop_unidentified,
    detect_language,
    fit_language_model,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where language `two` uses two scripts and 10% of `one` is mislabelled."""
    rng = random.Random(9)
    style_lang_pairs = (
        [("ka", "one")] * 270
        + [("st", "one")] * 30
        + [("st", "two"), ("zh", "two")] * 120
    )
    rows = [
        (prose(rng, rng.randint(10, 80), style), lang, None)
        for style, lang in style_lang_pairs
    ]
    edge_cases = [
        (text, lang, None) for text in EDGE_CASE_TEXTS for lang in ("one", None)
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_documents(spark, [*rows, *[rows[0]] * 200, *edge_cases]), "draw"
        )
    )


def predict_languages(spark, model, texts: list) -> list[tuple]:
    predictions = make_documents(spark, texts).select(
        "doc_id", detect_language(model).alias("found")
    )
    return [row[1:] for row in to_sorted_rows(predictions.select("doc_id", "found.*"))]


def test_detects_language_of_held_out_texts_of_any_length(spark, model):
    rng = random.Random(10)
    lang_by_style = {"ka": "one", "st": "two", "zh": "two"}
    cases = [
        (style, n_words)
        for style in lang_by_style
        for n_words in (*[3, 20, 200] * 10, 20_000)
    ]
    predictions = predict_languages(
        spark, model, [prose(rng, n_words, style).title() for style, n_words in cases]
    )
    assert [lang for lang, _, _ in predictions] == [
        lang_by_style[style] for style, _ in cases
    ]
    assert all(0 < score <= 1 and not rejected for _, score, rejected in predictions)


def test_texts_far_from_every_centroid_are_rejected(spark, model):
    rng = random.Random(11)
    outliers = [
        "".join(rng.choices(letters, k=900)) for letters in ("αβγδεζηθ ", "qwxzjvpfy ")
    ]
    predictions = predict_languages(spark, model, [None, "", "12 34 ?! ́", *outliers])
    assert predictions[:3] == [("und", 0, True)] * 3
    assert all(
        lang in ("one", "two") and rejected for lang, _, rejected in predictions[3:]
    )


def test_drop_unidentified_leaves_retained_rows_unchanged(spark, model):
    unlabelled_row = (prose(random.Random(1), 30), None, None)
    docs = with_conflicting_columns(
        make_documents(spark, [None, unlabelled_row]), "score"
    )
    filtered = drop_unidentified(docs.union(docs), model)
    assert to_sorted_rows(filtered) == to_sorted_rows(docs.filter("doc_id = 1")) * 2


def test_untrained_model_identifies_no_language(spark):
    untrained_model = fit_language_model(make_documents(spark, []))
    assert predict_languages(spark, untrained_model, ["words"]) == [("und", 0, True)]
    assert predict_languages(spark, untrained_model, []) == []


def test_downsamples_only_large_languages_by_lowest_hash(spark):
    rng = random.Random(12)
    majority_docs = make_documents(
        spark, [(prose(rng, 8), "one", None) for _ in range(900)]
    )
    minority_docs = make_documents(
        spark, [(prose(rng, 8, "st"), "two", None) for _ in range(7)]
    )
    lowest_hash_docs = majority_docs.orderBy(F.xxhash64("text")).limit(20)
    actual = fit_language_model(
        majority_docs.union(majority_docs).union(minority_docs), texts_per_language=20
    )
    expected = fit_language_model(lowest_hash_docs.union(minority_docs))
    assert (actual.idf == expected.idf).all() and (
        actual.centroids == expected.centroids
    ).all()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1"):
        fit_language_model(
            make_documents(spark, [("a", "one", None), ("b", "two", None)])
        )
