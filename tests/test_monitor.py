"""Tests for the streaming jobs on a topology small enough to verify by hand."""

import pytest
from pyspark.errors import StreamingQueryException

from plantwatch.jobs.lookup import load_devices
from plantwatch.operators.devices import get_latest_devices
from plantwatch.sources.topics import FolderTopic
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.changes import CounterChangeJob, SessionJob
from plantwatch.streaming.ingest import ReadingsJob
from plantwatch.streaming.legacy import LegacyMonitor, SecondLevelCounterJob
from plantwatch.streaming.monitor import HealthMonitor
from plantwatch.streaming.slots import AlertJob, BatchValidationJob, SnapshotJob
from plantwatch.streaming.watch import MinuteHealthJob, PreviewJob
from tests.compare import to_sorted_rows
from tests.samples import GREEN, RED, make_device, make_message, messages, topology

AMPLIFIER = make_device("amp", device_type="amplifier")
TAP = make_device("tap", "amp")
HOMES = [make_device(f"home{n}", "tap", f"H{n}") for n in (1, 2, 3, 4)]
ONE_RED_OF_FOUR = [
    make_message(n, n, f"M{n}", f"H{n}", RED if n == 1 else GREEN) for n in (1, 2, 3, 4)
]


@pytest.fixture
def plant(spark):
    return topology(spark, AMPLIFIER, TAP, *HOMES)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def feed(spark, topic):
    def publish_and_process(job, *rows):
        topic.append(messages(spark, *rows).coalesce(1))
        job.catch_up(topic.read_stream(spark))

    return publish_and_process


def flags(warehouse) -> dict:
    flagged_df = warehouse.lookup.read().filter("mer_flag IS NOT NULL")
    return {row.id: (row.mer_flag, row.topology_level) for row in flagged_df.collect()}


def test_monitor_updates_lookup_and_households_and_flags_tap_at_half_red(
    warehouse, plant, feed
):
    load_devices(warehouse, get_latest_devices(plant))
    attributes = to_sorted_rows(
        warehouse.lookup.read().drop("mer_flag", "topology_level")
    )
    job = HealthMonitor(warehouse)
    job.use_topology(plant)

    feed(
        job,
        *ONE_RED_OF_FOUR,
        make_message(5, 5, "M9", "unmapped", RED),
        make_message(6, 6, "M2", snr="?"),
    )
    green_homes = dict.fromkeys(["home2", "home3", "home4"], (0, 0))
    assert flags(warehouse) == {
        "home1": (1, 0),
        **green_homes,
        "tap": (0, 1),
        "amp": (0, 2),
    }

    feed(job, make_message(7, 20, "M2", "H2", RED))
    feed(job, *ONE_RED_OF_FOUR, make_message(6, 6, "M2", snr="?"))
    assert {"tap": (1, 1), "amp": (1, 2)}.items() <= flags(warehouse).items()
    households_df = warehouse.read_households().select("equip_addr", "mer_flag")
    assert to_sorted_rows(households_df) == [
        ("M1", 1),
        ("M2", 1),
        ("M3", 0),
        ("M4", 0),
        ("M9", 1),
    ]
    assert to_sorted_rows(
        warehouse.quarantine("messages").read().select("msg_offset")
    ) == [(6,)]
    assert (
        to_sorted_rows(warehouse.lookup.read().drop("mer_flag", "topology_level"))
        == attributes
    )


def test_restart_without_new_messages_writes_nothing(
    spark, warehouse, plant, topic, feed
):
    job = HealthMonitor(warehouse)
    job.use_topology(plant)
    feed(job, *ONE_RED_OF_FOUR)
    files_before = [sorted(table.read().inputFiles()) for table in job.tables()]
    HealthMonitor(warehouse).catch_up(topic.read_stream(spark))
    assert [sorted(table.read().inputFiles()) for table in job.tables()] == files_before


def test_running_monitor_refreshes_topology_without_new_readings(
    spark, warehouse, plant, topic
):
    topic.append(
        messages(spark, *ONE_RED_OF_FOUR[:2], make_message(5, 5, "M9", "H9", RED))
    )
    job = HealthMonitor(warehouse)
    job.use_topology(plant)
    query = job.start(topic.read_stream(spark), every_seconds=1)
    try:
        query.processAllAvailable()
        new_devices = [
            make_device("new"),
            make_device("home2", "new", "H2"),
            make_device("home9", "new", "H9"),
        ]
        job.use_topology(topology(spark, AMPLIFIER, TAP, *new_devices))
    finally:
        query.stop()
    assert flags(warehouse) == {"home2": (0, 0), "home9": (1, 0), "new": (1, 1)}


def test_job_fails_to_start_without_topology(warehouse, feed):
    with pytest.raises(RuntimeError, match="no topology"):
        feed(HealthMonitor(warehouse), make_message(1, 0))


def test_incremental_counter_misses_a_second_red_modem_and_goes_negative(
    warehouse, plant, feed
):
    job = CounterChangeJob(warehouse)
    job.use_topology(plant)
    feed(
        job,
        make_message(1, 0, "M1"),
        make_message(2, 1, "M2", snr=RED),
        make_message(3, 2, "M2"),
    )
    counters_df = job.result().select("msg_offset", "modems", "red")
    assert to_sorted_rows(counters_df) == [(1, 1, 0), (2, 2, 0), (3, 2, -1)]


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (LegacyMonitor, {"home1": (1, 0), "home2": (1, 1), "tap": (1, 2)}),
        (SecondLevelCounterJob, {"tap": (1, 2)}),
    ],
)
def test_legacy_jobs_write_flags_one_level_too_low(
    warehouse, plant, feed, job_type, expected
):
    job = job_type(warehouse)
    job.use_topology(plant)
    feed(job, *ONE_RED_OF_FOUR[:2])
    assert flags(warehouse) == expected


def test_slot_results_are_not_published_until_slot_closes(spark, warehouse, plant):
    alert_job = AlertJob(warehouse, open_slots=1)
    snapshot_job = SnapshotJob(warehouse, open_slots=1)
    for job in (alert_job, snapshot_job):
        job.use_topology(plant)
        job.process(
            messages(spark, make_message(1, 0), make_message(2, 11, snr=RED)), "first"
        )
        job.process(
            messages(spark, make_message(3, 19), make_message(4, 25, snr=RED)), "second"
        )
    assert alert_job.alerts.rows.read().count() == 0
    assert (
        to_sorted_rows(snapshot_job.snapshot().select("modems", "red")) == [(1, 0)] * 3
    )
    alert_job.close_all_slots()
    assert to_sorted_rows(alert_job.result().select("device_id", "red")) == [
        ("amp", 1),
        ("tap", 1),
    ]


def test_late_reading_merges_two_expired_sessions(warehouse, feed):
    job = SessionJob(warehouse)
    feed(
        job,
        make_message(1, 0),
        make_message(2, 100),
        make_message(3, 300),
        make_message(4, 900, "M3", "H2"),
    )
    feed(
        job,
        make_message(5, 50, "M2"),
        make_message(2, 100),
        make_message(6, 910, "M3", "H2"),
    )
    assert to_sorted_rows(job.result().select("readings", "modems")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert job.spells.withdrawals.read().count() == 2


def test_completed_batches_are_visible_to_sql_in_another_session(
    spark, tmp_path, plant, feed
):
    job = HealthMonitor(Warehouse(spark, str(tmp_path / "tables"), database="followed"))
    job.use_topology(plant)
    other_session = spark.newSession()
    red_ids_sql = "SELECT id FROM followed.lookup WHERE mer_flag = 1"
    feed(job, *ONE_RED_OF_FOUR)
    assert to_sorted_rows(other_session.sql(red_ids_sql)) == [("home1",)]
    feed(job, make_message(5, 20, "M1", "H1"), make_message(6, 20, "M2", "H2", RED))
    assert to_sorted_rows(other_session.sql(red_ids_sql)) == [("home2",)]


def test_house_session_expires_when_idle_time_exceeds_timeout(warehouse, feed):
    job = SessionJob(warehouse)
    feed(
        job,
        make_message(1, 0, snr=RED),
        make_message(2, 60, "M2"),
        make_message(3, 120.001, "M2"),
    )
    feed(job, make_message(4, 400, "M3", "H2"), make_message(5, 420, "M3", "H2"))
    sessions_df = job.result().select("hse_id", "readings", "modems", "red")
    assert to_sorted_rows(sessions_df) == [
        ("H1", 1, 1, 0),
        ("H1", 2, 2, 1),
        ("H2", 2, 1, 0),
    ]
    assert to_sorted_rows(job.open_spells.read().select("hse_id")) == [("H2",)]


def test_one_invalid_line_rejects_entire_batch(warehouse, feed):
    job = BatchValidationJob(warehouse)
    feed(job, make_message(1, 0), make_message(2, 9, snr="?"), make_message(3, 10))
    assert to_sorted_rows(job.held_back.read().select("msg_offset")) == [(1,), (2,)]
    assert to_sorted_rows(job.readings.read().select("msg_offset")) == [(3,)]


def test_strict_ingest_fails_on_invalid_line(warehouse, feed):
    with pytest.raises(StreamingQueryException, match="invalid telemetry record"):
        feed(
            ReadingsJob(warehouse, strict=True),
            make_message(1, 0),
            make_message(2, 1, snr="?"),
        )


def test_readings_with_late_or_invalid_timestamps_are_quarantined(warehouse, feed):
    job = MinuteHealthJob(warehouse)
    feed(
        job,
        make_message(1, 540),
        make_message(2, 541),
        make_message(3, 0, poll_time="?"),
    )
    assert to_sorted_rows(job.result().select("readings", "late_readings")) == [(1, 1)]
    assert to_sorted_rows(job.set_aside.read().select("msg_offset")) == [(2,), (3,)]


def test_preview_prints_first_readings_up_to_row_limit(warehouse, feed, capsys):
    feed(PreviewJob(warehouse, row_limit=2, show=True), *ONE_RED_OF_FOUR)
    stdout = capsys.readouterr().out
    assert "M2" in stdout and "M3" not in stdout
