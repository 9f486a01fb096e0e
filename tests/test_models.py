"""Tests validating the fitted models against reference solutions and held-out readings."""

import numpy as np
import pytest

from plantwatch.models import expected_snr, impairments
from plantwatch.models.red_forecast import RedForecastModel
from plantwatch.operators.readings import poll_readings
from plantwatch.plans import estimates
from plantwatch.plans.inputs import Inputs
from plantwatch.plans.inputs_sql import (
    POLL_CTES,
    SNR_HISTORY_CTES,
    latest_per_key_sql,
    statement,
)
from tests.compare import to_sorted_rows, assert_results_equal, run_sql
from tests.samples import (
    GREEN,
    RED,
    add_row_numbers,
    polls,
    make_record,
    write_data_folder,
)

EXAMPLES_SQL = """
    SELECT poll_no, mer_flag, lead(mer_flag) OVER modem AS next_red,
        lead(poll_time) OVER modem < TIMESTAMP '2024-03-01' AS trains
    FROM history WINDOW modem AS (PARTITION BY equip_addr ORDER BY poll_time)
    QUALIFY next_red IS NOT NULL
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def test_expected_snr_matches_least_squares_fit_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    readings_df = run_sql(
        data_dir, statement("FROM poll_readings", POLL_CTES)
    ).to_pandas()
    design_matrix = (
        readings_df[list(expected_snr.FEATURES)].assign(one=1).to_numpy(float)
    )
    snr = readings_df.snr.to_numpy(float)
    readings_df = readings_df.assign(
        snr=snr, fitted=design_matrix @ np.linalg.lstsq(design_matrix, snr)[0]
    )
    expected_df = readings_df.groupby("equip_addr")[["snr", "fitted"]].mean()

    actual_df = estimates.expected_snr_model(spark, data_dir, str(tmp_path / "model"))
    assert [row[0] for row in to_sorted_rows(actual_df)] == list(expected_df.index)
    np.testing.assert_allclose(
        [row[2:] for row in to_sorted_rows(actual_df)], expected_df, rtol=1e-9
    )
    loaded_model = expected_snr.ExpectedSnrModel.load(spark, str(tmp_path / "model"))
    assert_results_equal(
        loaded_model.compare_modems(Inputs(spark, data_dir).poll_readings()), actual_df
    )


@pytest.mark.parametrize("count", [1, 9])
def test_fit_is_exact_with_constant_and_collinear_features(spark, count):
    records = [
        make_record(
            f"M{n}", snr=str(40 - 2 * n), cm_icfr=str(n), pre_eq_tap_9=str(3 * n - 30)
        )
        for n in range(count)
    ]
    readings_df = poll_readings(polls(spark, *records))
    comparison_df = (
        expected_snr.ExpectedSnrModel.fit(readings_df)
        .compare_modems(readings_df)
        .toPandas()
    )
    np.testing.assert_allclose(
        comparison_df.expected_snr, comparison_df.mean_snr, rtol=1e-9
    )


def test_forecast_beats_naive_baselines_on_held_out_readings(spark, data_dirs):
    examples_df = run_sql(
        data_dirs["sample"], statement(EXAMPLES_SQL, SNR_HISTORY_CTES)
    ).to_pandas()
    holdout_df = examples_df[~examples_df.trains].sort_values("poll_no")
    forecast_df = estimates.next_reading_red_forecast(
        spark, data_dirs["sample"]
    ).toPandas()
    forecast_df = forecast_df.sort_values("poll_no")
    np.testing.assert_array_equal(
        forecast_df[["poll_no", "next_red"]], holdout_df[["poll_no", "next_red"]]
    )

    def compute_brier_score(predictions):
        return np.square(
            holdout_df.next_red.to_numpy() - np.asarray(predictions)
        ).mean()

    assert forecast_df.red_probability.between(0, 1).all()
    assert compute_brier_score(forecast_df.red_probability) <= compute_brier_score(
        examples_df[examples_df.trains].next_red.mean()
    )
    assert compute_brier_score(forecast_df.red_probability) <= compute_brier_score(
        holdout_df.mer_flag
    )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    training_records = [
        make_record(snr=str(28 + n % 7), poll_time=f"{n}-FEB-24 08:00:00")
        for n in range(10, 29)
    ]
    results = []
    for snr in (GREEN, RED):
        (tmp_path / snr).mkdir()
        history = add_row_numbers(
            [*training_records, make_record(snr=snr, poll_time="02-MAR-24 08:00:00")]
        )
        input_dir = write_data_folder(tmp_path / snr, {"modem_polls": history})
        forecast_df = estimates.next_reading_red_forecast(
            spark, input_dir, model_dir=f"{input_dir}/model"
        )
        (forecast,) = forecast_df.collect()
        results.append(
            (
                forecast.red_probability,
                RedForecastModel.load(spark, f"{input_dir}/model"),
            )
        )
    assert results[0] == results[1]


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.square(points[:, None] - centroids).sum(axis=2)


def compute_best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(7), []
    for _ in range(40):
        initial_centroids = rng.choice(points, impairments.NUM_CLUSTERS, replace=False)
        distances = np.square(points[:, None] - initial_centroids).sum(axis=2)
        for _ in range(30):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_impairment_clusters_are_converged_and_near_optimal(spark, data_dir, tmp_path):
    latest_readings_sql = (
        f"FROM {latest_per_key_sql('poll_readings', 'equip_addr', 'poll_no')}"
    )
    modems_df = (
        run_sql(data_dir, statement(latest_readings_sql, POLL_CTES))
        .to_pandas()
        .sort_values("equip_addr")
    )
    actual_df = estimates.impairment_clusters(
        spark, data_dir, str(tmp_path / "model")
    ).toPandas()
    actual_df = actual_df.sort_values("equip_addr")
    passthrough_columns = ["equip_addr", "inhome_wiring_flag"]
    np.testing.assert_array_equal(
        actual_df[passthrough_columns], modems_df[passthrough_columns]
    )

    features = modems_df[list(impairments.FEATURES)].to_numpy(float)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = actual_df.cluster.to_numpy()
    assert set(labels) == set(range(impairments.NUM_CLUSTERS))
    distances = squared_distances(points, labels)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 1.1 * compute_best_kmeans_cost(points)
    loaded_model = impairments.ImpairmentModel.load(spark, str(tmp_path / "model"))
    np.testing.assert_allclose(loaded_model.means, features.mean(axis=0))


@pytest.mark.parametrize("responses", [["1"], ["1", "1.0001", "1.0002", "900"]])
def test_assigns_one_cluster_per_signature_at_low_cardinality(spark, responses):
    modems_df = poll_readings(
        polls(spark, *[make_record(cm_icfr=value) for value in responses * 3])
    )
    assigned_df = impairments.ImpairmentModel.fit(modems_df).assign(modems_df)
    pairs = set(to_sorted_rows(assigned_df.select("cm_icfr", "cluster")))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(responses)
