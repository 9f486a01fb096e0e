"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plantwatch.jobs.lookup import load_devices
from plantwatch.plans import counters_sql, ingest_sql, monitoring_sql, watch_sql
from plantwatch.plans.inputs import Inputs
from plantwatch.sources.topics import FolderTopic, stream_packets, stream_records
from plantwatch.streaming import changes, ingest, legacy, monitor, slots, watch
from plantwatch.streaming.base import MicroBatchJob, TopologyAwareJob
from tests.compare import assert_results_equal, run_sql

REFERENCE_SQL = {
    monitor.HealthMonitor: monitoring_sql.LEVEL_STATE,
    monitor.HouseStateJob: monitoring_sql.BOOTSTRAPPED_HOUSES,
    slots.AlertJob: monitoring_sql.DEVICE_ALERTS,
    slots.SnapshotJob: monitoring_sql.SNAPSHOT_TOTALS,
    slots.StatePreviewJob: monitoring_sql.STATE_PREVIEWS,
    slots.BatchValidationJob: ingest_sql.BATCH_OUTCOMES,
    changes.TransitionJob: monitoring_sql.FLAG_TRANSITIONS,
    changes.SessionJob: monitoring_sql.HOUSE_SESSIONS,
    changes.CounterChangeJob: counters_sql.COUNTER_CHANGES,
    legacy.LegacyMonitor: monitoring_sql.LEGACY_LOOKUP,
    legacy.HouseCounterJob: counters_sql.HOUSE_COUNTERS,
    legacy.FeederCounterJob: counters_sql.FEEDER_COUNTERS,
    legacy.SecondLevelCounterJob: counters_sql.SECOND_LEVEL_COUNTERS,
    ingest.ReadingsJob: ingest_sql.ENRICHED_READINGS,
    ingest.QuarantineJob: ingest_sql.QUARANTINED_MESSAGES,
    ingest.HouseholdJob: ingest_sql.HOUSEHOLD_TABLE,
    ingest.PartitionedHouseholdJob: ingest_sql.LAST_READINGS_OF_PARTITIONS,
    ingest.MappedReadingsJob: ingest_sql.MAPPED_READINGS,
    ingest.DeduplicationJob: ingest_sql.FIRST_DELIVERIES,
    ingest.PacketJob: ingest_sql.PACKET_READINGS,
    watch.PreviewJob: watch_sql.BATCH_PREVIEWS,
    watch.SlidingWindowJob: watch_sql.SLIDING_WINDOWS,
    watch.MinuteHealthJob: watch_sql.MINUTE_HEALTH,
    watch.SilentModemJob: watch_sql.SILENT_MODEMS,
}
# The input is split into five chunks. The first arrives late, and the job crashes after writing the third.
ARRIVAL_ORDER = (1, 0, 2, 3, 4)
FAILING_CHUNK = 2


def crash_after_write(job: MicroBatchJob, source) -> None:
    def process_and_fail(batch_df, batch_id):
        type(job).process(job, batch_df, batch_id)
        raise OSError("lost before the batch was acknowledged")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="lost before"):
        job.catch_up(source)


def run_in_chunks(inputs: Inputs, job_type: type, source_dir: Path):
    warehouse = inputs.new_warehouse()
    if job_type is legacy.LegacyMonitor:
        load_devices(warehouse, inputs.devices())
    if issubclass(job_type, TopologyAwareJob):
        job_type(warehouse).use_topology(inputs.table("topology_rows"))
    if job_type is ingest.PacketJob:
        table_name = "port_packets"
        source = stream_packets(inputs.spark, str(source_dir))
    elif job_type is ingest.PartitionedHouseholdJob:
        table_name = "topic_records"
        source = stream_records(inputs.spark, str(source_dir))
    else:
        table_name = "telemetry_messages"
        source = FolderTopic(str(source_dir)).read_stream(inputs.spark)

    input_table = pq.read_table(f"{inputs.data_dir}/{table_name}.parquet")
    chunk_size = len(input_table) // len(ARRIVAL_ORDER) + 1
    for chunk_index in ARRIVAL_ORDER:
        pq.write_table(
            input_table.slice(chunk_index * chunk_size, chunk_size),
            source_dir / f"{chunk_index}.parquet",
        )
        if job_type is monitor.HouseStateJob:
            job_type(warehouse).bootstrap(inputs.table("modem_polls"))
        if chunk_index == FAILING_CHUNK and issubclass(job_type, MicroBatchJob):
            crash_after_write(job_type(warehouse), source)
        job_type(warehouse).catch_up(source)
    return job_type(warehouse)


@pytest.mark.parametrize("job_type", REFERENCE_SQL)
def test_result_matches_reference_after_late_data_restarts_and_crash(
    spark, data_dirs, tmp_path_factory, ahead, request, job_type
):
    data_dir = data_dirs["awkward"]
    topics_dir = tmp_path_factory.mktemp("topics")

    def run_job(job_type):
        source_dir = topics_dir / job_type.name
        source_dir.mkdir()
        return run_in_chunks(Inputs(spark.newSession(), data_dir), job_type, source_dir)

    job = ahead(request.node, run_job)
    expected = run_sql(data_dir, REFERENCE_SQL[job_type])
    assert_results_equal(job.result().select(expected.column_names), expected)
    if job_type is slots.SnapshotJob:
        assert_results_equal(
            job.snapshot(), run_sql(data_dir, monitoring_sql.LEVEL_STATE)
        )
