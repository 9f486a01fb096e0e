"""Tests that micro-batch I/O scales with the batch's messages, not with the state size."""

import uuid
from collections.abc import Callable

import pytest
from py4j.protocol import Py4JJavaError

from plantwatch.concurrency import run_concurrently
from plantwatch.schemas import PACKET_SCHEMA
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.changes import CounterChangeJob
from plantwatch.streaming.ingest import DeduplicationJob, PacketJob
from plantwatch.streaming.legacy import LegacyMonitor
from plantwatch.streaming.monitor import HealthMonitor
from plantwatch.streaming.slots import AlertJob
from tests.compare import to_sorted_rows
from tests.samples import (
    GREEN,
    RED,
    START,
    as_line,
    make_device,
    make_df,
    make_message,
    messages,
    make_record,
    topology,
)


def make_plant(spark, num_houses: int):
    """Build a topology of `num_houses` houses, each on its own tap."""
    taps = [make_device(f"tap{n}") for n in range(num_houses)]
    return topology(
        spark,
        *taps,
        *[make_device(f"home{n}", f"tap{n}", f"H{n}") for n in range(num_houses)],
    )


def make_reading(
    offset: int, second: float, house_index: int, snr: str = GREEN
) -> tuple:
    return make_message(offset, second, f"M{house_index}", f"H{house_index}", snr)


def count_input_rows(spark, action: Callable[[], object]) -> int:
    """Return the total input row count of all Spark jobs triggered by `action`."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counting input rows")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(get_stage_input_rows(status_store, stage_id) for stage_id in stage_ids)


def get_stage_input_rows(status_store, stage_id: int) -> int:
    """Return a stage's input row count, or 0 if the stage is not in the status store.

    A full status store retains the latest executed stages but evicts skipped ones immediately.
    """
    try:
        return status_store.lastStageAttempt(stage_id).inputRecords()
    except Py4JJavaError as error:
        if "No stage with id" not in str(error):
            raise
        return 0


@pytest.mark.parametrize("job_type", [HealthMonitor, CounterChangeJob])
def test_rows_read_for_new_and_late_messages_do_not_scale_with_state_size(
    spark, tmp_path, job_type
):
    def measure_rows_read(num_houses: int) -> int:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 1)
        job = job_type(Warehouse(session, str(tmp_path / str(num_houses))))
        job.use_topology(make_plant(session, num_houses))
        job.process(
            messages(
                session, *[make_reading(n, 50, n) for n in range(num_houses)]
            ).coalesce(1),
            "0",
        )
        # Warm the cache: links are read once per topology, not once per batch.
        job.cached_topology().count()
        batch_df = messages(
            session, make_reading(-1, 0, 10, RED), make_reading(num_houses, 60, 11, RED)
        )
        return count_input_rows(session, lambda: job.process(batch_df, "1"))

    small, large = run_concurrently(
        spark, lambda: measure_rows_read(3_000), lambda: measure_rows_read(30_000)
    )
    assert 0 < large <= 2 * small


def test_rows_read_by_legacy_counters_do_not_scale_with_house_or_feeder_size(
    spark, tmp_path
):
    def measure_rows_read(size: int) -> int:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 1)
        job = LegacyMonitor(Warehouse(session, str(tmp_path / str(size))))
        homes = [make_device(f"home{n}", "tap", f"H{n}") for n in range(size)]
        job.use_topology(topology(session, make_device("tap"), *homes))
        bulk_site_rows = [
            make_message(size + n, 50, f"bulk{n}", "H10") for n in range(size)
        ]
        history_df = messages(
            session, *bulk_site_rows, *[make_reading(n, 50, n) for n in range(size)]
        )
        job.process(history_df.coalesce(1), "0")
        job.cached_topology().count()
        batch_df = messages(
            session, make_reading(-1, 0, 10, RED), make_reading(2 * size, 60, 11, RED)
        )
        return count_input_rows(session, lambda: job.process(batch_df, "1"))

    small, large = run_concurrently(
        spark, lambda: measure_rows_read(3_000), lambda: measure_rows_read(30_000)
    )
    assert 0 < large <= 2 * small


def test_rows_are_written_once_and_late_message_corrects_only_affected_rows(
    spark, warehouse
):
    def process_batch(batch_id: int, *rows: tuple) -> list[tuple[int, list]]:
        """Restart both jobs, process a batch, and return each job's row count and withdrawn keys."""
        alert_job = AlertJob(warehouse, open_slots=1)
        change_job = CounterChangeJob(warehouse)

        def run_job(job, table, key_column):
            job.use_topology(make_plant(spark, 3))
            job.process(messages(spark, *rows), str(batch_id))
            return table.rows.read().count(), to_sorted_rows(
                table.withdrawals.read().select(key_column)
            )

        return run_concurrently(
            spark,
            lambda: run_job(alert_job, alert_job.alerts, "device_id"),
            lambda: run_job(change_job, change_job.changes, "hse_id"),
        )

    future_messages = [make_reading(n, 86_400 + 10 * n, 2) for n in range(-6, 0)]
    process_batch(
        0, *future_messages, make_reading(0, 0, 0, RED), make_reading(1, 1, 1, RED)
    )
    process_batch(1, make_reading(10, 10, 0), make_reading(11, 11, 1))
    assert process_batch(2, make_reading(10, 10, 0), make_reading(20, 20, 0)) == [
        (4, []),
        (11, []),
    ]
    late_message = make_message(5, 5, "second modem", "H1")
    assert process_batch(3, late_message, make_reading(21, 21, 0)) == [
        (6, [("tap1",)] * 2),
        (14, [("H1",)]),
    ]


def test_deduplicates_on_write_so_reads_need_no_shuffle(spark, warehouse):
    dedup_job = DeduplicationJob(warehouse)
    packet_job = PacketJob(warehouse)
    for batch_id in range(2):
        dedup_job.process(messages(spark, make_reading(batch_id, 0, 1)), str(batch_id))
        packet = (7, START, as_line(make_record()).encode())
        packet_job.process(make_df(spark, PACKET_SCHEMA, [packet]), str(batch_id))
    for result_df in (dedup_job.result(), packet_job.result()):
        assert result_df.count() == 1
        assert (
            "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
        )
