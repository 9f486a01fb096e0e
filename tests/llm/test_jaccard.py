"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from plantwatch.llm import jaccard, tally
from plantwatch.llm.overlaps import count_overlaps
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    lowercase_ascii,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.samples import make_df


def cluster_brute_force(texts: list, width: int, threshold: str) -> list[tuple]:
    shingle_sets = []
    for words in (words_of(lowercase_ascii(text)) for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            threshold
        ) * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, degrees)
    )


def generate_similar_texts() -> list:
    """Generate edit chains, near duplicates, shared boilerplate, exact duplicates and edge cases."""
    rng, texts = random.Random(1), []
    for accumulate_edits in (True, True, False):
        base_words = prose(rng, 90).split()
        for _ in range(25):
            words = base_words if accumulate_edits else list(base_words)
            words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    boilerplate = prose(rng, 60)
    texts += [f"{boilerplate}\n{prose(rng, rng.randint(1, 14))}" for _ in range(25)]
    texts += [
        texts[3].upper(),
        texts[3],
        "a b",
        "A  B",
        "b a",
        "a a a a a a",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(4, "0.85", 6), (5, "0.8", 1024)]
)
def test_components_and_degrees_match_brute_force_across_tile_sizes(
    spark, monkeypatch, width, threshold, tile
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", tile)
    monkeypatch.setattr(tally, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(tally, "KEYS_PER_SHARD", 2000)
    texts = generate_similar_texts()
    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_shingles", "anchor", "copies"
    ).repartition(3)
    actual = jaccard.find_similar_components(docs, width, float(threshold))
    expected = cluster_brute_force(texts, width, threshold)
    assert to_sorted_rows(actual) == expected
    deduplicated = jaccard.drop_near_duplicates(docs, width, float(threshold)).select(
        "doc_id"
    )
    assert to_sorted_rows(deduplicated) == sorted(
        {(component_id,) for _, _, component_id, _ in expected}
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a, words_b = ([f"{letter}{n}" for n in range(23)] for letter in "ab")
    texts = [
        " ".join(words) for words in (words_a, words_a[:20], words_b, words_b[:19])
    ]
    actual = jaccard.find_similar_components(make_documents(spark, texts), 4, 0.85)
    assert to_sorted_rows(actual) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 20, 2, 0),
        (3, 16, 3, 0),
    ]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rows = [
        (5, "same"),
        (5, "same"),
        (5, None),
        (7, "same"),
        (None, "same"),
        (8, None),
        (9, ""),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows])
    deduplicated = jaccard.drop_near_duplicates(
        with_conflicting_columns(docs, "component_id", "row")
    )
    assert deduplicated.columns == [*docs.columns, "component_id", "row"]
    expected = [(None, "same"), (5, "same"), (8, None), (9, "")]
    assert to_sorted_rows(deduplicated.select("doc_id", "text")) == expected


def test_empty_input_returns_no_components(spark):
    assert jaccard.find_similar_components(make_documents(spark, [])).collect() == []


def test_overlap_counts_are_exact_with_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, size)) for size in rng.integers(0, 80, 40)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    np.testing.assert_array_equal(count_overlaps(sets), np.triu(expected, 1))
