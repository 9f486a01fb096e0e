"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from plantwatch.llm import tally
from plantwatch.llm.language_model import HEAPS_EXPONENT, score_texts
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    lowercase_ascii,
    with_conflicting_columns,
    words_of,
)
from tests.samples import make_df

END_TOKEN = "\n"


class RecursiveReferenceModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        ngrams = (ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.tokens = sum(self.words.values())

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [END_TOKEN, *words_of(lowercase_ascii(text)), END_TOKEN]
        return [
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + len(self.words) + 1)
        history_count = self.counts[ngram[:-1]]
        prior_weight = 5 * max(history_count, 1) ** HEAPS_EXPONENT
        return (self.counts[ngram] + prior_weight * self.probability(ngram[1:])) / (
            history_count + prior_weight
        )


def generate_sentences(count: int) -> list[str]:
    rng = random.Random(2)
    phrases = [
        "The cat sat",
        "on the mat",
        "a dog ran",
        "to THE cat",
        "and then",
        "it sat down",
    ]
    return [
        " ".join(rng.choices(phrases, k=rng.choice([1, 3, 200]))) for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 1500)
    texts = [*generate_sentences(30), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5]]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "score", "trained_on"
    ).repartition(2)
    actual = to_sorted_rows(score_texts(docs, F.col("doc_id") % 3 > 0, order))
    model = RecursiveReferenceModel(
        [text for n, text in enumerate(texts) if n % 3], order
    )
    for doc_id, (row, text) in enumerate(zip(actual, texts, strict=True)):
        ngrams = model.grams(text)
        in_vocab_count = sum(ngram[-1] in model.words for ngram in ngrams)
        assert row[:5] == (
            doc_id,
            doc_id % 3 > 0,
            len(ngrams),
            in_vocab_count,
            model.tokens,
        )
        assert row[5] == pytest.approx(
            sum(log10(model.probability(ngram[-1:])) for ngram in ngrams)
        )
        assert row[6] == pytest.approx(
            sum(log10(model.probability(ngram)) for ngram in ngrams)
        )
    held_out = [row for row in actual if not row[1]]
    assert order == 1 or sum(row[6] for row in held_out) > 0.8 * sum(
        row[5] for row in held_out
    )


@pytest.mark.parametrize(
    "history", [(END_TOKEN,), (END_TOKEN, "the"), ("the", "cat"), ("new", "cat")]
)
def test_reference_probabilities_sum_to_one(history):
    model = RecursiveReferenceModel(generate_sentences(20), 3)
    total = sum(
        model.probability((*history, word)) for word in [*model.words, "unknown"]
    )
    assert total == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(None, "a b", None, None, None)] * 2)
    assert (
        to_sorted_rows(score_texts(docs, F.col("doc_id") > 0))
        == [(None, False, 3, 0, 0, 0, 0)] * 2
    )
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_scoring_reuses_shuffle_exchange(spark):
    scores = score_texts(
        make_documents(spark, ["a b c", "b c d"]).checkpoint(), F.lit(True)
    )
    scores.collect()
    final_plan, _ = (
        scores._jdf.queryExecution().executedPlan().toString().rsplit("Initial Plan", 1)
    )
    assert "ReusedExchange" in final_plan
