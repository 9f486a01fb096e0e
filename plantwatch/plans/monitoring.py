"""Run the health monitor and related streaming jobs on the recorded topic."""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.times import timestamp_literal
from plantwatch.jobs.lookup import build_lookup_rows
from plantwatch.jobs.replay import replay_export
from plantwatch.jobs.topology import map_households, read_household_paths
from plantwatch.operators.devices import upsert_devices, get_latest_devices
from plantwatch.operators.health import build_house_links
from plantwatch.plans.inputs import Inputs
from plantwatch.reports.dashboard import summarize_flags
from plantwatch.sources.topics import FolderTopic
from plantwatch.storage import folders
from plantwatch.storage.scratch import materialize, new_scratch_path
from plantwatch.streaming.base import StreamJob
from plantwatch.streaming.changes import SessionJob, TransitionJob
from plantwatch.streaming.legacy import LegacyMonitor
from plantwatch.streaming.monitor import HealthMonitor, HouseStateJob
from plantwatch.streaming.slots import AlertJob, SnapshotJob, StatePreviewJob

DEFAULT_RESTART_TIME = "2024-03-05 00:00:00"


def network_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor end to end and return each device's flag and level from the lookup table.

    Each device is reported at the highest of the three levels at which it has modems, and is red if
    at least half of those modems are red. Devices without modems have a null flag.
    """
    data = Inputs(spark, data_dir)
    monitor = HealthMonitor(data.new_warehouse())
    lookup_rows = build_lookup_rows(data.devices())
    monitor.use_paths(lookup_rows)
    return _build_monitored_lookup(monitor, lookup_rows, data.stream())


def network_health_stream_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's flag and level as computed by the legacy monitor.

    Intended for comparison with old dashboards: the counters undercount, and level-1 flags are
    written to households. See `streaming.legacy`.
    """
    data = Inputs(spark, data_dir)
    monitor = LegacyMonitor(data.new_warehouse())
    lookup_rows, _ = run_concurrently(
        spark,
        lambda: build_lookup_rows(data.devices()),
        lambda: monitor.use_topology(data.table("topology_rows")),
    )
    return _build_monitored_lookup(monitor, lookup_rows, data.stream())


def health_state_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime | str = DEFAULT_RESTART_TIME
) -> DataFrame:
    """Return the monitor's three-level state after stopping at `stop_at` and restarting.

    One row per device and level. Messages are published in two batches. A new job instance reads
    the second, so it must recover the results of the first from persisted state.
    """
    monitor, topic = _run_monitor_until(Inputs(spark, data_dir), stop_at)
    restarted = HealthMonitor(monitor.warehouse)
    restarted.catch_up(topic.read_stream(spark))
    return restarted.result()


def topology_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    refresh_at: datetime | str = DEFAULT_RESTART_TIME,
) -> DataFrame:
    """Return the monitor's three-level state after applying topology updates at `refresh_at`.

    One row per device and level. Moved houses roll up to their new devices immediately, without
    reprocessing any messages.
    """
    data = Inputs(spark, data_dir)
    updated = upsert_devices(
        data.devices(), get_latest_devices(data.table("topology_updates"))
    )
    (monitor, topic), new_links = run_concurrently(
        spark,
        lambda: _run_monitor_until(data, refresh_at),
        lambda: materialize(build_house_links(updated)),
    )
    monitor.use_links(new_links)
    monitor.catch_up(topic.read_stream(spark))
    return monitor.result()


def live_dashboard_stream(
    spark: SparkSession, data_dir: str, ask_at: datetime | str = DEFAULT_RESTART_TIME
) -> DataFrame:
    """Summarize the lookup and household tables before monitoring, at `ask_at`, and at the end.

    One row per `stage`, table and group. The monitor keeps running between snapshots. Each snapshot
    uses the same SQL, which depends only on the names of the two views.
    """
    data = Inputs(spark, data_dir)
    warehouse = data.new_warehouse(database=f"plant_{uuid.uuid4().hex}")
    monitor = HealthMonitor(warehouse)
    lookup_rows = build_lookup_rows(data.devices())
    monitor.use_paths(warehouse.lookup.devices.upsert(lookup_rows))
    warehouse.create()

    def take_snapshot(stage: str) -> DataFrame:
        summary = summarize_flags(spark, warehouse.database)
        return materialize(summary.select(F.lit(stage).alias("stage"), "*"))

    messages = data.table("telemetry_messages")
    before_cutoff = F.col("received_at") < timestamp_literal(ask_at)
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    snapshots = [take_snapshot("start")]
    folders.make_folder(spark, topic.folder)
    query = monitor.start(topic.read_stream(spark), every_seconds=1)
    try:
        for stage, predicate in {
            "midway": before_cutoff,
            "end": ~before_cutoff,
        }.items():
            topic.append(messages.filter(predicate))
            query.processAllAvailable()
            snapshots.append(take_snapshot(stage))
    finally:
        query.stop()
        monitor.release_topology()
    return reduce(DataFrame.union, snapshots)


def household_map_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's three-level state using the household map CSV as its topology.

    One row per device and level. The map includes every line of a household and resolves each id to
    its first line, so duplicate ids can produce counts that differ from the lookup table's.
    """
    data = Inputs(spark, data_dir)
    folder = new_scratch_path(spark, "household-map")
    map_households(data.table("topology_rows"), folder)
    monitor = HealthMonitor(data.new_warehouse())
    monitor.use_paths(read_household_paths(monitor.warehouse, folder))
    monitor.catch_up(data.stream())
    return monitor.result()


def export_replay_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the poll and topology exports through the full pipeline and return the red devices.

    Reproduces the dashboard's output and verifies that each stage can read the previous stage's
    output.
    """
    data = Inputs(spark, data_dir)
    folder = new_scratch_path(spark, "replay")
    return replay_export(data.table("modem_polls"), data.table("topology_rows"), folder)


def house_state_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each house's state, bootstrapped from the poll history and updated from the stream.

    Bootstrapping avoids waiting for every modem to report to a new job. One row per house, mapped
    or not; `initial_flag` is computed from the history alone.
    """
    data = Inputs(spark, data_dir)
    job = HouseStateJob(data.new_warehouse())
    job.bootstrap(data.table("modem_polls"))
    job.catch_up(data.stream())
    return job.result()


def house_state_timeout(
    spark: SparkSession, data_dir: str, timeout_seconds: int = 60
) -> DataFrame:
    """Sessionize each house's readings, expiring its state after `timeout_seconds` of inactivity.

    One row per house and session, including the open session. Counts reset at the start of each
    session.
    """
    return Inputs(spark, data_dir).run_stream(
        SessionJob, timeout_seconds=timeout_seconds
    )


def modem_flag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings at which a modem's flag changed between red and green.

    Modems are tracked per house, in offset order. A first reading is not a transition, even if red.
    """
    return Inputs(spark, data_dir).run_stream(TransitionJob)


def state_snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known and red devices at each level after every batch.

    One row per batch and level, for time series charts. Includes devices not updated by the
    batch.
    """
    return Inputs(spark, data_dir).run_stream(SnapshotJob)


def state_preview_stream(
    spark: SparkSession, data_dir: str, row_limit: int = 10
) -> DataFrame:
    """Return counts and flags for the first `row_limit` devices at each level after every batch.

    Devices are ordered by id so that the same few can be tracked while the rollup runs.
    """
    return Inputs(spark, data_dir).run_stream(StatePreviewJob, row_limit=row_limit)


def device_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised and cleared for first- and second-level devices.

    Emits a row when a device's flag differs between the start and end of a batch. A change that
    reverts within the same batch does not trigger an alert.
    """
    return Inputs(spark, data_dir).run_stream(AlertJob)


def _build_monitored_lookup(
    monitor: StreamJob, lookup_rows: DataFrame, messages: DataFrame
) -> DataFrame:
    """Upsert devices and run the monitor concurrently; they write different lookup columns."""
    lookup = monitor.warehouse.lookup
    run_concurrently(
        monitor.spark,
        lambda: lookup.devices.upsert(lookup_rows),
        lambda: monitor.catch_up(messages),
    )
    return lookup.read().select(
        "id", "device_type", "house_id", "mer_flag", "topology_level"
    )


def _run_monitor_until(
    data: Inputs, cutoff: datetime | str
) -> tuple[HealthMonitor, FolderTopic]:
    """Run a monitor on the messages before `cutoff`, then publish the rest to its topic."""
    messages = data.table("telemetry_messages")
    before_cutoff = F.col("received_at") < timestamp_literal(cutoff)
    monitor = HealthMonitor(data.new_warehouse())
    topic = FolderTopic(new_scratch_path(data.spark, "topic"))
    run_concurrently(
        data.spark,
        lambda: monitor.use_topology(data.table("topology_rows")),
        lambda: topic.append(messages.filter(before_cutoff)),
    )
    monitor.catch_up(topic.read_stream(data.spark))
    topic.append(messages.filter(~before_cutoff))
    return monitor, topic
