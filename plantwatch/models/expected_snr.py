"""A linear regression model that predicts SNR from the wiring measurements."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.models.saved import SavedModel
from plantwatch.schemas import SNR_COLUMN

FEATURES = (
    "cm_icfr",
    "ripples",
    "upstrm_chnl_bandwidth",
    "pre_eq_tap_9",
    "pre_eq_tap_10",
)
# Singular values of the correlation matrix below this relative cutoff are numerical noise.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ExpectedSnrModel(SavedModel):
    """Ordinary least squares with an intercept; `weights` are in `FEATURES` order."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, readings: DataFrame) -> Self:
        """Fit in a single pass that aggregates the readings into means and covariances.

        The normal equations are solved by pseudo-inverse, so the fitted values are exact even if a
        feature is constant, as the channel width often is, or collinear with the others.
        """
        means, covariance = _compute_moments(readings, (*FEATURES, SNR_COLUMN))
        varying = np.flatnonzero(covariance.diagonal()[:-1] > 0)
        stddev = np.sqrt(covariance[varying, varying])
        correlation = covariance[np.ix_(varying, varying)] / np.outer(stddev, stddev)
        snr_covariance = covariance[varying, -1] / stddev
        weights = np.zeros(len(FEATURES))
        weights[varying] = (
            np.linalg.lstsq(correlation, snr_covariance, _RANK_TOLERANCE)[0] / stddev
        )
        return cls(float(means[-1] - weights @ means[:-1]), weights.tolist())

    def predict(self) -> Column:
        """Return the predicted SNR of each reading."""
        feature_weights = zip(FEATURES, self.weights, strict=True)
        terms = [
            F.col(name).cast("double") * weight for name, weight in feature_weights
        ]
        return sum(terms, F.lit(self.intercept))

    def compare_modems(self, readings: DataFrame) -> DataFrame:
        """Return the reading count, mean observed SNR and mean predicted SNR of each modem."""
        return readings.groupBy("equip_addr").agg(
            F.expr("count(*) AS readings"),
            F.expr(f"avg({SNR_COLUMN}) AS mean_snr"),
            F.avg(self.predict()).alias("expected_snr"),
        )


def _compute_moments(
    readings: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and covariance matrix of the columns, or zeros if there are no rows.

    Values are shifted by a reference row before their products are summed. This keeps the sums
    small, avoiding catastrophic cancellation, and gives a constant column exactly zero variance.
    """
    origin = readings.select(*columns).first()
    if origin is None:
        return np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    shifted = readings.selectExpr(
        *[f"{name} - {origin[name]!r}D AS {name}" for name in columns]
    )
    terms = ["1D", *columns]
    products = [f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)]
    sums = np.zeros((len(terms), len(terms)))
    upper_triangle = np.triu_indices(len(terms))
    sums[upper_triangle] = sums.T[upper_triangle] = shifted.selectExpr(
        *products
    ).first()
    moments = sums / sums[0, 0]
    offsets = moments[0, 1:]
    return np.array(origin) + offsets, moments[1:, 1:] - np.outer(offsets, offsets)
