"""Commands that run streaming jobs and maintain their tables."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantwatch.cli.options import (
    ONE_LINE,
    SETTINGS,
    TOPIC,
    WAREHOUSE,
    Command,
    UsageError,
    location,
    option,
    register,
    parse_settings,
    topic_from_args,
)
from plantwatch.functions.times import BATCH_SECONDS
from plantwatch.jobs.topology import read_household_paths
from plantwatch.operators.health import build_house_links
from plantwatch.sources import files, topics
from plantwatch.storage.tables import Table
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming import changes, ingest, legacy, slots, watch
from plantwatch.streaming.base import StreamJob, TopologyAwareJob
from plantwatch.streaming.monitor import HealthMonitor, HouseStateJob

COMMANDS: list[Command] = []
command = partial(register, COMMANDS)

TOPIC_JOBS = {
    job.name: job
    for job in (
        HealthMonitor,
        HouseStateJob,
        ingest.ReadingsJob,
        ingest.QuarantineJob,
        ingest.HouseholdJob,
        ingest.PartitionedHouseholdJob,
        ingest.MappedReadingsJob,
        ingest.DeduplicationJob,
        slots.AlertJob,
        slots.SnapshotJob,
        slots.StatePreviewJob,
        slots.BatchValidationJob,
        changes.TransitionJob,
        changes.SessionJob,
        changes.CounterChangeJob,
        watch.PreviewJob,
        watch.SlidingWindowJob,
        watch.MinuteHealthJob,
        watch.SilentModemJob,
        watch.HeavyHitterJob,
        legacy.HouseCounterJob,
        legacy.FeederCounterJob,
        legacy.SecondLevelCounterJob,
        legacy.LegacyMonitor,
    )
}
JOBS = {**TOPIC_JOBS, ingest.PacketJob.name: ingest.PacketJob}

_SOURCE_OPTIONS = (
    *TOPIC,
    option(
        "--text",
        "the folder holds text files named by first offset",
        action="store_true",
    ),
    option("--group", "a prefix for the Kafka consumer group"),
    option(
        "--batch-limit", "the most Kafka messages, or files, in a micro-batch", type=int
    ),
)
_TRIGGER_OPTIONS = (
    option("--every", "seconds between micro-batches", type=int, default=BATCH_SECONDS),
    option("--once", "process what is there, then stop", action="store_true"),
)
_TABLE_OPTIONS = (
    WAREHOUSE,
    option(
        "--job", "take this job's own tables instead of the shared ones", choices=JOBS
    ),
    SETTINGS,
)


@command(
    *_SOURCE_OPTIONS,
    WAREHOUSE,
    *_TRIGGER_OPTIONS,
    option("--household-map", "take the topology from this output of map-households"),
    option(
        "--database",
        "keep the views lookup and household_info current in this database",
    ),
    ONE_LINE,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep the household table and the lookup table's flags current.

    The topology is reloaded on every start, by default from the lookup table.
    """
    messages = _read_message_stream(spark, args)
    job = HealthMonitor(Warehouse(spark, args.warehouse, args.database))
    devices_table = job.warehouse.lookup.devices
    if args.household_map:
        job.use_paths(
            read_household_paths(
                job.warehouse, args.household_map, line_breaks=args.line_breaks
            )
        )
    elif devices_table.is_written():
        job.use_links(build_house_links(devices_table.read()))
    else:
        raise UsageError(
            "the lookup table is empty: run load-lookup, or give --household-map"
        )
    _run_job(job, messages, args)


@command(
    option("job", "the job to run", choices=TOPIC_JOBS),
    *_SOURCE_OPTIONS,
    WAREHOUSE,
    *_TRIGGER_OPTIONS,
    SETTINGS,
    option(
        "--topology", "the topology export, for the first run of a job that needs one"
    ),
    option("--polls", "a poll export from which the job house_state starts"),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run any of the streaming jobs on the telemetry topic."""
    messages = _read_message_stream(spark, args)
    job = create_job(TOPIC_JOBS[args.job], spark, args)
    if isinstance(job, ingest.PartitionedHouseholdJob) and args.folder:
        messages = topics.stream_records(spark, args.folder, args.batch_limit)
    if isinstance(job, TopologyAwareJob):
        if args.topology:
            job.use_topology(files.read_topology_export(spark, args.topology))
        elif not job.topology.is_written():
            raise UsageError(f"the first run of {job.name} needs --topology")
    if isinstance(job, HouseStateJob) and args.polls:
        job.bootstrap(files.read_poll_export(spark, args.polls))
    _run_job(job, messages, args)


@command(
    location("--folder", "the folder into which the port writes its packets"),
    option(
        "--raw",
        "each file is one payload, not a Parquet file of many",
        action="store_true",
    ),
    WAREHOUSE,
    *_TRIGGER_OPTIONS,
)
def packets(spark: SparkSession, args: Namespace) -> None:
    """Parse the lines in an output port's binary payloads into readings."""
    read_stream = topics.stream_payload_files if args.raw else topics.stream_packets
    _run_job(
        ingest.PacketJob(Warehouse(spark, args.warehouse)),
        read_stream(spark, args.folder),
        args,
    )


@command(*_TABLE_OPTIONS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table's commits into one. Run only while no job is writing to these tables."""
    for table in _tables(spark, args):
        table.compact()


@command(*_TABLE_OPTIONS)
def obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the table folders that are no longer needed. Safe to use while jobs are running.

    A retention job can delete them once the queries in flight at listing time have finished.
    """
    for table in _tables(spark, args):
        for folder in table.obsolete_folders():
            print(folder)


def create_job(
    job_type: type[StreamJob], spark: SparkSession, args: Namespace
) -> StreamJob:
    """Instantiate `job_type` with the warehouse and settings specified in `args`."""
    return job_type(
        Warehouse(spark, args.warehouse), **parse_settings(job_type, args.set)
    )


def _tables(spark: SparkSession, args: Namespace) -> list[Table]:
    if args.job:
        return create_job(JOBS[args.job], spark, args).tables()
    return Warehouse(spark, args.warehouse).tables()


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    topic = topic_from_args(args, group=args.group, batch_limit=args.batch_limit)
    if args.text and args.folder:
        return topics.stream_line_files(spark, args.folder, args.batch_limit)
    return topic.read_stream(spark)


def _run_job(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    if args.once:
        job.catch_up(source)
    else:
        job.start(source, args.every).awaitTermination()
