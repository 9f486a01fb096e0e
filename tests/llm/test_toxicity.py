"""Tests for toxicity lexicon matching and fitting. The insults and obfuscations are synthetic."""

import random

import pyarrow as pa
import pytest

from plantwatch.llm.lexicon import THRESHOLD, Lexicon, Matcher, normalize_texts
from plantwatch.llm.toxicity import drop_toxic, fit_lexicon, toxicity_score
from tests.compare import to_sorted_rows
from tests.costs import collect_stage_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import make_df

LABELS_SCHEMA = "doc_id long, toxic int"


def compute_matched_weight(text: str, lexicon: Lexicon = Lexicon()) -> float:
    ((normalized, _),) = normalize_texts(pa.array([text]))
    matcher = Matcher(list(lexicon.weights), lexicon.exceptions)
    return matcher.weight(normalized, list(lexicon.weights.values()))


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT!!",
        "1d10ts",
        "$cum",
        "ѕсum",
        "mοrοn",
        "c1own",
        "stup!d",
        "ｌｏｓｅｒ",
        "tra​sh",
        "a-scum",
    ],
)
def test_matches_obfuscated_insults(disguised):
    assert compute_matched_weight(f"you {disguised}, really") == 1


@pytest.mark.parametrize(
    "harmless", ["an oxymoron", "the Trash\ncan", "pond scum.", "closer 1015"]
)
def test_ignores_substrings_and_exception_phrases(harmless):
    assert compute_matched_weight(harmless) == 0
    assert compute_matched_weight(f"scum {harmless} scum scum") == 3


def test_uses_highest_weight_among_matches_at_same_offset():
    lexicon = Lexicon({"go": 0.25, "go away": 2.0, "g*": 0.5}, exceptions=())
    assert compute_matched_weight("Go away, go!", lexicon) == 2.5
    assert compute_matched_weight("anything", Lexicon({}, ())) == 0


def test_prefix_requires_longer_word_and_does_not_shadow_identical_stem():
    assert compute_matched_weight("mud, muddle mud", Lexicon({"mud+": 2.0}, ())) == 2
    assert (
        compute_matched_weight(
            "mud, muddle mud", Lexicon({"mud*": 0.5, "mud+": 2.0}, ())
        )
        == 3
    )
    assert (
        compute_matched_weight("mud, muddle mud", Lexicon({"mud*": 0.5}, ("mud+",)))
        == 1
    )


def test_score_is_length_normalized_and_edge_case_rows_are_retained(spark):
    texts = [*EDGE_CASE_TEXTS, "stupid idiot" + " fine" * 50_000, "stupid idiot"]
    docs = with_conflicting_columns(make_documents(spark, texts), "score", "toxicity")
    scores = [
        score for _, score in to_sorted_rows(docs.select("doc_id", toxicity_score()))
    ]
    assert scores[:-2] == [0] * len(EDGE_CASE_TEXTS)
    assert 0 < scores[-2] < THRESHOLD < scores[-1] < 1
    clean_docs = docs.filter("NOT text <=> 'stupid idiot'")
    assert to_sorted_rows(drop_toxic(docs.union(docs))) == to_sorted_rows(
        clean_docs.union(clean_docs)
    )
    assert drop_toxic(docs.limit(0)).collect() == []


def test_fitted_lexicon_classifies_held_out_texts_correctly(spark):
    rng, texts, labels = random.Random(8), [], []
    for i in range(600):
        words = prose(rng, rng.randint(20, 200)).split()
        labels.append(int(i % 5 == 0))
        for _ in range(labels[-1] * (2 + len(words) // 60)):
            words.insert(rng.randrange(len(words)), "grox" + prose(rng, 1))
        # The insults' shared prefix is common and non-toxic as a standalone word.
        texts.append(" ".join(words) + " grox" * (i % 2))
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, *[texts[0]] * 30, *EDGE_CASE_TEXTS]), "toxic"
    )
    train_labels = [
        *enumerate(labels[:400]),
        *enumerate([1] * 30, 600),
        (0, 0),
        (630, 0),
        (631, None),
    ]
    lexicon = fit_lexicon(
        docs, make_df(spark, LABELS_SCHEMA, [*train_labels, (None, 1)])
    )
    assert set(lexicon.weights) - set(Lexicon().weights) == {"grox+"}
    scores = to_sorted_rows(docs.select("doc_id", toxicity_score(lexicon)))
    assert [int(score >= THRESHOLD) for _, score in scores[400:600]] == labels[400:]


def generate_labelled_texts(rng: random.Random, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs. Every fifth text is toxic, with three insults sharing a stem."""
    rows = []
    for i in range(count):
        insults = ["grox" + prose(rng, 1) for _ in range(3 * (i % 5 == 0))]
        rows.append((" ".join([prose(rng, 40), *insults]), int(bool(insults))))
    return rows


def learn_lexicon_from_rows(spark, rows: list[tuple[str, int]]) -> Lexicon:
    texts, labels = zip(*rows)
    return fit_lexicon(
        make_documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, list(enumerate(labels))),
    )


def generate_long_unique_text(rng: random.Random) -> str:
    """Generate a synthetic text with thousands of words and stems that appear in no other text."""
    return " ".join(["".join(rng.choices("bcdfhjpqvwz", k=10)) for _ in range(700)] * 3)


def test_duplicates_of_long_toxic_text_do_not_dominate_term_selection(spark):
    rng = random.Random(9)
    long_text = generate_long_unique_text(rng)
    held_out = generate_labelled_texts(rng, 100)
    duplicates = [
        *[(long_text, 1)] * 200,
        *((f"{long_text} {i}", 1) for i in range(200)),
    ]
    lexicon = learn_lexicon_from_rows(
        spark, [*generate_labelled_texts(rng, 200), *duplicates]
    )
    texts, labels = zip(*held_out, (long_text, 1))
    scores = to_sorted_rows(
        make_documents(spark, texts).select("doc_id", toxicity_score(lexicon))
    )
    assert tuple(int(score >= THRESHOLD) for _, score in scores) == labels


def test_exact_duplicates_do_not_change_lexicon(spark):
    rows = generate_labelled_texts(random.Random(10), 100)
    assert learn_lexicon_from_rows(
        spark, [*rows, *rows[:2] * 300]
    ) == learn_lexicon_from_rows(spark, rows)


def test_search_continues_after_pass_with_no_gain(spark, monkeypatch):
    monkeypatch.setattr("plantwatch.llm.toxicity.CANDIDATES_PER_PASS", 2)
    # "qq" and "zz" rank first, but their penalty on the single clean text outweighs their gain.
    rows = [(f"qq zz {i}", 1) for i in range(10)] + [("qq zz " * 100, 0)]
    rows += [(f"vex vex {i}", 1) for i in range(4)]
    assert set(learn_lexicon_from_rows(spark, rows).weights) - set(
        Lexicon().weights
    ) == {"vex"}


def test_terms_only_in_clean_texts_are_not_shuffled(spark):
    rng = random.Random(11)
    rows = [
        *generate_labelled_texts(rng, 100),
        *((generate_long_unique_text(rng), 0) for _ in range(40)),
    ]
    metrics = collect_stage_metrics(spark, lambda: learn_lexicon_from_rows(spark, rows))
    assert metrics.shuffled_bytes < sum(len(text) for text, _ in rows)


def test_unique_texts_are_not_shuffled(spark):
    rng = random.Random(13)
    rows = [
        *generate_labelled_texts(rng, 100),
        *((rng.randbytes(10_000).hex(), 0) for _ in range(50)),
    ]
    docs = make_documents(spark, [text for text, _ in [*rows, rows[0]]])
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, (_, label) in enumerate([*rows, rows[0]])],
    )
    metrics = collect_stage_metrics(
        spark, lambda: fit_lexicon(docs.union(docs.filter("doc_id = 1")), labels)
    )
    assert metrics.shuffled_bytes < sum(len(text) for text, _ in rows) / 4


def test_uses_max_text_per_id_and_deduplicates_texts_per_label(spark):
    rows = [
        (1, "a moron"),
        (1, "scum"),
        (1, None),
        (2, "scum"),
        (3, "scum"),
        (None, "loser"),
    ]
    rows += [
        *[(4, "trash")] * 3,
        (5, "trash"),
        (6, None),
        (7, ""),
        (8, "clown"),
        (8, "fine"),
    ]
    labels = [
        (1, 1),
        (2, 1),
        (2, 0),
        (None, 0),
        *((doc_id, 0) for doc_id in range(3, 9)),
    ]
    docs = make_df(spark, "doc_id long, text string", rows)
    lexicon = fit_lexicon(docs, make_df(spark, LABELS_SCHEMA, labels))
    distinct_rows = [("scum", 1), ("scum", 0), ("trash", 0), ("", 0), ("fine", 0)]
    assert {term for term, weight in lexicon.weights.items() if weight < 1} == {
        "scum",
        "trash",
    }
    assert lexicon == learn_lexicon_from_rows(spark, distinct_rows)
    assert (
        fit_lexicon(docs.limit(0), make_df(spark, LABELS_SCHEMA, labels)) == Lexicon()
    )


def test_lexicon_is_unchanged_when_terms_exceed_broadcast_limit(spark, monkeypatch):
    edge_cases = [(text, label) for text in EDGE_CASE_TEXTS for label in (0, 1)]
    rows = [*generate_labelled_texts(random.Random(12), 100), *edge_cases]
    lexicon = learn_lexicon_from_rows(spark, rows)
    assert set(lexicon.weights) - set(Lexicon().weights) == {"grox+"}
    monkeypatch.setattr("plantwatch.operators.keyed.MAX_BROADCAST_IDS", 0)
    assert learn_lexicon_from_rows(spark, rows) == lexicon


def test_single_toxic_text_adds_no_terms(spark):
    lexicon = learn_lexicon_from_rows(
        spark, [("grox grox", 1), ("fine", 0), (None, 0), ("", 0)]
    )
    assert lexicon == Lexicon()


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_returns_seed_lexicon_when_a_label_class_is_missing(spark, labels):
    assert (
        fit_lexicon(
            make_documents(spark, ["text"]), make_df(spark, LABELS_SCHEMA, labels)
        )
        == Lexicon()
    )
