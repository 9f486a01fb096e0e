"""Tests for proximity clustering against a brute-force pairwise reference."""

from random import Random

import numpy as np
import pytest

from plantwatch.functions.geo import EARTH_RADIUS_METRES
from plantwatch.operators import components
from plantwatch.operators.proximity import proximity_clusters
from tests.compare import to_sorted_rows
from tests.samples import make_df


def cluster_brute_force(points: list[tuple], radius_metres: float) -> list[tuple]:
    ids, *degrees = zip(*sorted(points), strict=True)
    latitude, longitude = np.radians(degrees)
    lat_haversine = np.sin((latitude[:, None] - latitude) / 2) ** 2
    lon_haversine = np.sin((longitude[:, None] - longitude) / 2) ** 2
    angle = 2 * np.arcsin(
        np.sqrt(
            lat_haversine + np.outer(np.cos(latitude), np.cos(latitude)) * lon_haversine
        )
    )
    adjacency = EARTH_RADIUS_METRES * angle <= radius_metres
    labels, previous_labels = np.arange(len(ids)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(ids)).min(axis=1),
            labels,
        )
    return [
        (ids[n], ids[label], int((labels == label).sum()))
        for n, label in enumerate(labels)
    ]


def test_clusters_are_exact_for_dense_points_chains_poles_and_antimeridian(spark):
    rng = Random(2)

    def sample_positions(latitude, longitude, spread, count):
        return [
            (latitude + rng.uniform(0, spread), longitude + rng.uniform(0, spread))
            for _ in range(count)
        ]

    positions = [
        *sample_positions(40, -100, 0.02, 350),
        *sample_positions(10, 10, 0.0003, 200),
        *sample_positions(10.001195, 10, 0.0003, 200),
        *sample_positions(10.002397, 10, 0.0003, 200),
        *[(-30.0, 20.0)] * 80,
        *[(5 + 0.00089 * step, 5.0) for step in range(120)],
        *[(0.0, 179.9997), (0.0, -179.9997), (89.9997, 0.0), (89.9997, 180.0)],
    ]
    points = [(str(n), *position) for n, position in enumerate(positions)]
    points_df = make_df(spark, "id string, latitude double, longitude double", points)
    assert to_sorted_rows(proximity_clusters(points_df, 100)) == cluster_brute_force(
        points, 100
    )


def test_connected_components_merge_across_chunks(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(components, "ARROW_BATCHES_PER_PIECE", 1)
    edges = [(f"{n:03}", f"{n + 2:03}") for n in range(600)]
    result_df = components.connected_components(
        make_df(session, "a string, b string", edges)
    )
    assert to_sorted_rows(result_df) == [(f"{n:03}", f"{n % 2:03}") for n in range(602)]


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        proximity_clusters(spark.range(0), 0)
