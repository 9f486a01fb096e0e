"""Telemetry ingestion queries: publishing, parsing, joining, merging and archiving."""

from pyspark.sql import DataFrame, SparkSession

from plantwatch.jobs.archive import ReadingsArchive
from plantwatch.jobs.households import backfill_households, merge_messages
from plantwatch.operators.partitions import OFFSET_KEYS, audit_offsets
from plantwatch.operators.readings import encode_lines
from plantwatch.plans.inputs import Inputs
from plantwatch.schemas import SNR_COLUMN
from plantwatch.sources.topics import FolderTopic
from plantwatch.storage.scratch import new_scratch_path
from plantwatch.streaming.ingest import (
    DeduplicationJob,
    HouseholdJob,
    MappedReadingsJob,
    PacketJob,
    PartitionedHouseholdJob,
    QuarantineJob,
    ReadingsJob,
)
from plantwatch.streaming.slots import BatchValidationJob


def telemetry_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the poll export to a topic and return the resulting messages.

    Each record produces one message, whether valid or not. Delimiters are not escaped, so a '|'
    inside a field shifts the remaining fields when a consumer parses the message.
    """
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish(encode_lines(Inputs(spark, data_dir).table("modem_polls")))
    return topic.read(spark).selectExpr("msg_offset AS poll_no", "msg_value")


def telemetry_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid messages into typed readings with the MER and wiring flags.

    Returns one row per message, without deduplication. `poll_time` is null if the record's
    timestamp cannot be parsed.
    """
    return Inputs(spark, data_dir).run_stream(ReadingsJob)


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed message with its rejection reason.

    The raw line is preserved so that it can be corrected and republished.
    """
    return Inputs(spark, data_dir).run_stream(QuarantineJob)


def telemetry_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each 10-second batch, rejecting it if any line is malformed.

    Returns one row per non-empty batch. Intended for consumers that need all-or-nothing batch
    delivery.
    """
    return Inputs(spark, data_dir).run_stream(BatchValidationJob)


def reading_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by modem and poll time, keeping the first delivery.

    Readings with a null poll time cannot be matched, so they are all retained.
    """
    return Inputs(spark, data_dir).run_stream(DeduplicationJob)


def household_info_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the household table and return each modem's latest reading.

    Recency is determined by offset rather than poll time; `stale_overwrites` shows where the two
    differ.
    """
    return Inputs(spark, data_dir).run_stream(HouseholdJob)


def topic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modem's latest reading from the partitioned topics, with its message metadata.

    Readings are ordered by offset within a partition and by arrival time across partitions.
    """
    inputs = Inputs(spark, data_dir)
    job = PartitionedHouseholdJob(inputs.new_warehouse())
    job.catch_up(inputs.stream("topic_records"))
    reading_cols = ["hse_id", SNR_COLUMN, "inhome_wiring_flag", "mer_flag"]
    return job.result().select("equip_addr", *OFFSET_KEYS, "received_at", *reading_cols)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range and delivery anomalies for each partition.

    Gaps indicate lost messages, redeliveries indicate consumer restarts, and out-of-order messages
    indicate producer clock skew.
    """
    return audit_offsets(Inputs(spark, data_dir).table("topic_records"))


def readings_topology_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its household and that household's first two upstream devices.

    Returns one row per reading and matching topology row. Readings for unmapped houses are dropped.
    """
    return Inputs(spark, data_dir).run_stream(MappedReadingsJob)


def packet_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode readings from the binary payloads received on the packet port.

    Returns one row per packet and line. Redelivered packets are deduplicated, and packets that are
    not valid UTF-8 are rejected in full.
    """
    inputs = Inputs(spark, data_dir)
    job = PacketJob(inputs.new_warehouse())
    job.catch_up(inputs.stream("port_packets"))
    return job.result()


def household_info_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the household table from the poll export, then upsert the live messages.

    Returns one row per modem, with `action` set to kept, updated or inserted. Live messages always
    take precedence over polls.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    backfill_households(warehouse, inputs.table("modem_polls"))
    actions_df = merge_messages(warehouse, inputs.table("telemetry_messages"))
    merged_df = warehouse.read_households().join(actions_df, "equip_addr", "left")
    return merged_df.fillna({"action": "kept"})


def readings_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the poll export and return the manifest, with one row per day.

    Readings are grouped by UTC poll date; those without a poll time are grouped under a null date.
    """
    archive = ReadingsArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(Inputs(spark, data_dir).table("modem_polls"))
    return archive.manifest.read()
