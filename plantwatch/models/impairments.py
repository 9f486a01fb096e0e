"""k-means clustering of modem echo signatures, to find impairment types that no rule covers.

A single k-means run often converges to a poor local optimum, so MLlib fits all modems with several
seeds concurrently and the run with the lowest training cost is kept.
"""

import logging
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.models.saved import SavedModel

FEATURES = ("cm_icfr", "ripples", "pre_eq_tap_9", "pre_eq_tap_10")
NUM_CLUSTERS = 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImpairmentModel(SavedModel):
    """k-means on features standardized as (value - mean) * factor; `centres` use the same scale."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        modems: DataFrame,
        n_clusters: int = NUM_CLUSTERS,
        n_runs: int = 8,
        max_iter: int = 100,
    ) -> Self:
        """Fit on one row per modem. Materialize `modems` first, as it is scanned several times."""
        mean_exprs = [F.expr(f"coalesce(avg({n}), 0)") for n in FEATURES]
        scale_exprs = [
            F.expr(f"IF(min({n}) < max({n}), 1 / stddev_pop({n}), 0)") for n in FEATURES
        ]
        means, factors = modems.select(
            F.array(*mean_exprs), F.array(*scale_exprs)
        ).first()
        model = cls(means, factors, [[0.0] * len(FEATURES)])
        if not any(factors):
            return model
        features = array_to_vector(F.array(*map(F.expr, model._scaled())))
        features_df = modems.select(features.alias("features"))
        params = {"k": n_clusters, "maxIter": max_iter, "initSteps": 3, "tol": 0.005}
        fit_jobs = [
            partial(KMeans(seed=seed, **params).fit, features_df)
            for seed in range(n_runs)
        ]
        fitted_models = run_concurrently(modems.sparkSession, *fit_jobs)
        best_model = min(fitted_models, key=lambda fitted: fitted.summary.trainingCost)
        if best_model.summary.numIter == max_iter:
            _log.warning("the clusters were still moving after %d passes", max_iter)
        return replace(
            model, centres=[centre.tolist() for centre in best_model.clusterCenters()]
        )

    def assign(self, modems: DataFrame) -> DataFrame:
        """Add a `cluster` column with the index of the nearest cluster centre."""
        distances = ", ".join(
            " + ".join(
                f"pow({x} - {coord!r}D, 2)" for x, coord in zip(self._scaled(), centre)
            )
            for centre in self.centres
        )
        return modems.selectExpr("*", f"array({distances}) AS distances").selectExpr(
            "* EXCEPT (distances)",
            "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        )

    def _scaled(self) -> list[str]:
        scaling = zip(FEATURES, self.means, self.factors, strict=True)
        return [
            f"({feature} - {mean!r}D) * {factor!r}D"
            for feature, mean, factor in scaling
        ]
