"""Tests for text quality metrics against pure-Python counts, and for per-group thresholds."""

import random
from collections import Counter

from plantwatch.llm.quality import evaluate_quality, compute_text_metrics
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    words_of,
)


def compute_expected_counts(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(map(str.isupper, text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts_without_python_udfs(spark):
    rng, fragments = random.Random(12), [
        "a",
        "A",
        "b#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)),
    ]
    texts += ["a a a", "a a a a", prose(rng, 40_000)]
    metrics = compute_text_metrics(
        with_conflicting_columns(
            make_documents(spark, texts), "words", "n_words"
        ).checkpoint()
    )
    assert [row[3:] for row in to_sorted_rows(metrics)] == [
        compute_expected_counts(text or "") for text in texts
    ]
    assert "Python" not in metrics._jdf.queryExecution().executedPlan().toString()


def test_quality_thresholds_vary_by_group(spark):
    rng = random.Random(13)

    def generate_code_text() -> str:
        return prose(rng, 60).replace(" ", "& ")

    # Code-like text is under 25% of `ka` and of the corpus, but 100% of the null-language group.
    baseline_rows = [(prose(rng, 60), "ka", "news") for _ in range(300)]
    baseline_rows += [
        (generate_code_text(), *group) for group in [("ka", None), (None, "forum")] * 40
    ]
    cases = {
        (generate_code_text(), "ka", "news"): ["symbols"],
        (prose(rng, 60).upper(), "ka", "news"): ["capitals"],
        (generate_code_text(), "ka", "small source"): ["symbols"],
        (generate_code_text(), None, "small source"): [],
        (generate_code_text(), "small language", "forum"): ["symbols"],
    }
    docs = with_conflicting_columns(
        make_documents(spark, [*cases, (None, "xx", "empty"), *baseline_rows]), "limits"
    )
    actual = to_sorted_rows(
        evaluate_quality(docs).select("doc_id", "out_of_limits", "passed")
    )
    assert [violations for _, violations, _ in actual[: len(cases)]] == list(
        cases.values()
    )
    assert [passed for *_, passed in actual[len(cases) :]] == [
        False,
        *[True] * len(baseline_rows),
    ]


def test_handles_duplicate_rows_and_empty_input(spark):
    docs = make_documents(spark, ["same words"]).selectExpr(
        "bigint(NULL) doc_id", "* EXCEPT (doc_id)"
    )
    assert (
        to_sorted_rows(evaluate_quality(docs.union(docs)).select("doc_id", "passed"))
        == [(None, True)] * 2
    )
    assert evaluate_quality(docs.limit(0)).collect() == []
