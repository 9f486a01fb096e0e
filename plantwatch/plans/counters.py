"""Queries for the legacy incremental counters and their drift from exact counts."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.plans.inputs import Inputs
from plantwatch.reports.health import detect_counter_drift
from plantwatch.streaming.changes import CounterChangeJob
from plantwatch.streaming.legacy import (
    FeederCounterJob,
    HouseCounterJob,
    SecondLevelCounterJob,
)


def house_state_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped house's final incremental counters.

    One row per house. `red` is only updated when a known modem's flag changes, so it can undercount
    or even go negative. See `operators.counters`.
    """
    return Inputs(spark, data_dir).run_stream(HouseCounterJob)


def upstream_state_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first-level device's final incremental counters.

    A house contributes its counts as of its first batch; afterwards only changes to its flag
    propagate to the device.
    """
    return Inputs(spark, data_dir).run_stream(FeederCounterJob)


def second_level_state_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-2 counters that the legacy job keeps for each first-level device.

    Due to a bug in that job, the counters are not keyed by the parent device. The flags are also
    written to the lookup table.
    """
    return Inputs(spark, data_dir).run_stream(SecondLevelCounterJob)


def house_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the house's incremental counters after each matched reading.

    One row per message, even if it changed nothing, as an audit trail for unexpected counter values.
    """
    return Inputs(spark, data_dir).run_stream(CounterChangeJob)


def rollup_mode_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the houses whose flag differs between the incremental counters and an exact count.

    These houses will change colour when migrating from the legacy job to the monitor.
    """
    inputs = Inputs(spark, data_dir)
    return detect_counter_drift(inputs.message_readings(), inputs.devices())
