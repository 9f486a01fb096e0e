"""Streaming queries for inspecting the live feed."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.plans.inputs import Inputs
from plantwatch.streaming.watch import (
    HeavyHitterJob,
    MinuteHealthJob,
    PreviewJob,
    SilentModemJob,
    SlidingWindowJob,
)


def batch_preview_stream(
    spark: SparkSession, data_dir: str, row_limit: int = 10
) -> DataFrame:
    """Return the first `row_limit` readings of every batch.

    `place` is the row number within the batch, ordered by offset. Useful as a sanity check on a
    running feed.
    """
    return Inputs(spark, data_dir).run_stream(PreviewJob, row_limit=row_limit)


def node_sliding_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each node's readings over 10-second windows that slide every 2 seconds.

    One row per window and node, with the red reading count and minimum SNR, for detecting noise
    bursts in real time.
    """
    return Inputs(spark, data_dir).run_stream(SlidingWindowJob)


def node_minute_health_stream(
    spark: SparkSession, data_dir: str, allowed_seconds: int = 600
) -> DataFrame:
    """Count each node's on-time, red and late readings per minute of event time.

    A reading is late if it arrives more than `allowed_seconds` after its poll time. Late readings
    are counted separately so that they do not silently change the results for earlier minutes.
    """
    return Inputs(spark, data_dir).run_stream(
        MinuteHealthJob, allowed_seconds=allowed_seconds
    )


def silent_modems_stream(
    spark: SparkSession, data_dir: str, silence_seconds: int = 600
) -> DataFrame:
    """Return the modems that have stopped reporting, with their latest reading.

    Their stored flags are going stale. Inactivity is measured against the latest message rather
    than wall-clock time, so a paused feed does not trigger false alerts.
    """
    return Inputs(spark, data_dir).run_stream(
        SilentModemJob, silence_seconds=silence_seconds
    )


def chatty_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's heavy hitters (houses and modems) with approximate reading counts.

    Includes every source with at least 0.5% of the readings and none with less than 0.25%.
    """
    return Inputs(spark, data_dir).run_stream(HeavyHitterJob)
