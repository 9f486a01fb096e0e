"""Sketch-based approximate statistics and fitted models over the poll export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.times import timestamp_literal
from plantwatch.models import impairments, trend
from plantwatch.models.expected_snr import ExpectedSnrModel
from plantwatch.models.red_forecast import RedForecastModel, build_forecast_examples
from plantwatch.operators.keyed import get_latest_per_key
from plantwatch.plans.inputs import Inputs
from plantwatch.reports import estimates
from plantwatch.storage.scratch import materialize, new_scratch_path

DEFAULT_CUTOFF = "2024-03-01 00:00:00"


def node_distinct_modems_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting and ever-red modems per node and day, per node and overall.

    `scope` identifies the aggregation level. The daily sketches are merged for the wider scopes,
    so the readings are scanned only once.
    """
    return estimates.estimate_distinct_modems(Inputs(spark, data_dir).poll_readings())


def signal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-node percentiles of the measurements that the rules check.

    One row per node, measure and percentile, showing how close a node is to the thresholds.
    """
    return estimates.estimate_signal_percentiles(
        Inputs(spark, data_dir).poll_readings()
    )


def affected_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many billing accounts downstream of each device ever had a red reading.

    Used to rank repairs by customer impact. An account with several houses counts once.
    """
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_affected_accounts(
        inputs.poll_readings(), inputs.devices()
    )


def modem_snr_trend(
    spark: SparkSession, data_dir: str, since: datetime | str = trend.DEFAULT_SINCE
) -> DataFrame:
    """Return each modem's fitted current SNR and its projection one week ahead.

    The trend is a linear regression over at least five readings from `since` onwards. It gives
    early warning of a degrading modem while it is still green.
    """
    return trend.compute_snr_trends(Inputs(spark, data_dir).poll_readings(), since)


def expected_snr_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare each modem's mean SNR with the SNR predicted from its wiring.

    A modem far below its `expected_snr` has a fault that the wiring does not explain. The model is
    saved to `model_dir`.
    """
    readings = Inputs(spark, data_dir).poll_readings()
    model = ExpectedSnrModel.fit(readings)
    model.save(spark, model_dir or new_scratch_path(spark, "model"))
    return model.compare_modems(readings)


def next_reading_red_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime | str = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on data before `cutoff`, and return predictions and labels from `cutoff` onwards.

    One row per reading, with the probability that its modem's next reading is red. The model is
    saved to `model_dir`.
    """
    examples = build_forecast_examples(Inputs(spark, data_dir).poll_readings())
    examples = materialize(examples.filter("next_red IS NOT NULL"))
    is_training = F.col("next_time") < timestamp_literal(cutoff)
    model = RedForecastModel.fit(examples.filter(is_training))
    model.save(spark, model_dir or new_scratch_path(spark, "model"))
    return examples.filter(~is_training).select(
        "poll_no", "equip_addr", "next_red", model.predict().alias("red_probability")
    )


def impairment_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster modems by echo signature, and return each modem's cluster and wiring flag.

    A cluster that is far from the healthy one but never flagged by the wiring rule indicates a
    fault type that no rule covers. The model is saved to `model_dir`.
    """
    readings = Inputs(spark, data_dir).poll_readings()
    columns = ["equip_addr", "poll_no", "inhome_wiring_flag", *impairments.FEATURES]
    latest_readings = materialize(
        get_latest_per_key(readings.select(columns), ["equip_addr"], ["poll_no"])
    )
    model = impairments.ImpairmentModel.fit(latest_readings)
    model.save(spark, model_dir or new_scratch_path(spark, "model"))
    return model.assign(latest_readings).select(
        "equip_addr", "cluster", "inhome_wiring_flag"
    )
