"""Reliability reports: outages, flapping devices, alert duration and health by modem model."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators.readings import message_readings, poll_readings
from plantwatch.plans.inputs import Inputs
from plantwatch.reports import reliability
from plantwatch.streaming.slots import AlertJob


def outage_root_causes(
    spark: SparkSession, data_dir: str, silence_seconds: int = 600, min_houses: int = 3
) -> DataFrame:
    """Return the topmost devices with at least 90% of their modems silent at the end of the feed.

    Modems downstream of a cable cut stop reporting rather than turn red, so the rollup misses them.
    The feed is the union of the recorded topic and the records of the partitioned topics.
    """
    data = Inputs(spark, data_dir)
    columns = ["received_at", "msg_value"]
    messages = data.table("telemetry_messages").select(columns)
    readings = message_readings(
        messages.union(data.table("topic_records").select(columns))
    )
    return reliability.detect_outages(
        readings, data.devices(), silence_seconds, min_houses
    )


def flapping_devices(
    spark: SparkSession, data_dir: str, min_flips: int = 3
) -> DataFrame:
    """Return devices whose stored flag changes repeatedly, which suggests a loose connection.

    One row per id with at least `min_flips` transitions. Replayed writes are deduplicated.
    """
    return reliability.detect_flapping(
        Inputs(spark, data_dir).table("flag_writes"), min_flips
    )


def device_red_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and duration for each first- and second-level device.

    `seconds_red` covers cleared alerts only; `red_since` is the start time of the open alert, if
    any.
    """
    return reliability.compute_time_in_red(Inputs(spark, data_dir).run_stream(AlertJob))


def equipment_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's red modem count with the count expected on the nodes where it is used.

    A `red` count far above `expected_red` indicates a model-specific fault.
    """
    polls = Inputs(spark, data_dir).table("modem_polls")
    return reliability.compute_health_by_model(poll_readings(polls, "model_name"))
