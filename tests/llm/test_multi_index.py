"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from plantwatch.llm import multi_index
from plantwatch.llm.codebooks import fit_codebooks
from plantwatch.llm.multi_index import build_index, measure_recall, search
from tests.compare import to_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df

SCHEMA = "vec_id long, embedding array<float>"


def find_neighbours_brute_force(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank + 1, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k])
        ]
    return neighbours


def test_cells_are_traversed_in_descending_similarity_order():
    rng = np.random.default_rng(0)
    codebooks = fit_codebooks(rng.normal(size=(300, 6)), 7)
    query = rng.normal(size=6)
    similarities = np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(-similarities).tolist()


def test_recall_is_high_and_full_traversal_is_exact(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SHARD_VALUES", 3000)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 15)) * rng.uniform(1, 2, (12, 1))
    vectors = (
        centroids[rng.integers(12, size=2400)] + rng.normal(size=(2400, 15)) / 2
    ).astype("f4")
    vectors[::3] = vectors[0]
    embeddings = with_conflicting_columns(
        make_df(spark, SCHEMA, enumerate(vectors)), "cell", "score", "shard"
    )
    index = build_index(embeddings, 10)
    queries = embeddings.filter("vec_id % 10 = 0")
    expected = find_neighbours_brute_force(vectors, range(0, 2400, 10), 10)

    actual = to_sorted_rows(search(index, queries, 10, share=1))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )
    assert index.share < 0.7
    assert measure_recall(index, queries, 10) >= 0.9
    assert index.shards.selectExpr("max(size(ids))").first()[0] < 300


def test_larger_table_scans_smaller_fraction_with_same_sample_size(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SAMPLE_VALUES", 4 * 1000)
    vectors = np.random.default_rng(2).normal(size=(20_000, 4)).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = make_df(spark, SCHEMA, enumerate(vectors))
    small_index = build_index(embeddings.filter("vec_id < 1000"))
    large_index = build_index(embeddings)
    assert large_index.share < small_index.share / 8
    actual = to_sorted_rows(
        search(large_index, embeddings.filter("vec_id % 200 = 0")).select(
            "query_id", "vec_id"
        )
    )
    expected = {
        (row[0], row[2])
        for row in find_neighbours_brute_force(vectors, range(0, 20_000, 200), 20)
    }
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (2, [3.0]),
        (2, [2.0]),
        (3, [1.0, 2.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = make_df(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    actual = search(build_index(embeddings), embeddings.filter("vec_id NOT IN (2, 3)"))
    assert to_sorted_rows(actual) == [(1, 1, 2, 3.0), (1, 2, 3, 3.0)]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(make_df(spark, SCHEMA, []))
    assert search(index, make_df(spark, SCHEMA, [(1, [1.0])])).collect() == []
