"""Commands that read an export and write files, tables or messages."""

import logging
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantwatch.cli.options import (
    DATABASE,
    ONE_LINE,
    OUTPUT,
    POLLS,
    TOPIC,
    TOPOLOGY,
    WAREHOUSE,
    Command,
    database_from_args,
    location,
    option,
    register,
    topic_from_args,
)
from plantwatch.jobs import bank, households, lookup, topology
from plantwatch.jobs.archive import ReadingsArchive
from plantwatch.jobs.replay import replay_export
from plantwatch.operators.devices import get_latest_devices
from plantwatch.operators.readings import encode_lines
from plantwatch.schemas import FLAG_WRITE_SCHEMA
from plantwatch.sources import files
from plantwatch.storage.warehouse import Warehouse

COMMANDS: list[Command] = []
command = partial(register, COMMANDS)
_log = logging.getLogger(__name__)


@command(TOPOLOGY, OUTPUT, ONE_LINE)
def export_devices(spark: SparkSession, args: Namespace) -> None:
    """Write every device with all of its columns and its path to the root as JSON lines."""
    topology.export_devices(
        _read_topology_lines(spark, args, with_attributes=True), args.output
    )
    _warn_if_report_has_rows(spark, "lines without an id", f"{args.output}/quarantine")
    _warn_if_report_has_rows(spark, "devices on loops", f"{args.output}/loops")


@command(TOPOLOGY, OUTPUT, ONE_LINE)
def map_households(spark: SparkSession, args: Namespace) -> None:
    """Write every household with its chain of upstream devices as CSV."""
    topology.map_households(
        _read_topology_lines(spark, args, by_position=True), args.output
    )
    _warn_if_report_has_rows(
        spark, "households below a gap or a loop", f"{args.output}/broken"
    )


@command(location("--devices", "the JSON lines from export-devices"), WAREHOUSE)
def load_lookup(spark: SparkSession, args: Namespace) -> None:
    """Create the dashboard's tables and load exported devices into the lookup table."""
    lookup.load_device_json(Warehouse(spark, args.warehouse), args.devices)


@command(TOPOLOGY, WAREHOUSE, ONE_LINE)
def reload_topology(spark: SparkSession, args: Namespace) -> None:
    """Upsert a newer topology export into the lookup table, preserving the flags."""
    lookup.reload_topology(
        Warehouse(spark, args.warehouse), _read_topology_lines(spark, args)
    )


@command(location("--writes", "a log of flag writes, as Parquet"), WAREHOUSE)
def apply_flags(spark: SparkSession, args: Namespace) -> None:
    """Set flags and levels in the lookup table from a log of writes."""
    writes = spark.read.schema(FLAG_WRITE_SCHEMA).parquet(args.writes)
    lookup.apply_flag_writes(Warehouse(spark, args.warehouse), writes)


@command(POLLS, *TOPIC, ONE_LINE)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Send each record of a poll export to the telemetry topic as a pipe-delimited line."""
    topic_from_args(args).publish(encode_lines(_read_polls(spark, args)))


@command(
    location("--lines", "text files with one pipe-delimited record per line"), *TOPIC
)
def publish_lines(spark: SparkSession, args: Namespace) -> None:
    """Send pre-encoded lines, such as repaired records, to the telemetry topic."""
    topic_from_args(args).publish(
        files.read_text_lines(spark, args.lines).toDF("poll_no", "msg_value")
    )


@command(POLLS, WAREHOUSE, ONE_LINE)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load each modem's last poll into the household table."""
    households.backfill_households(
        Warehouse(spark, args.warehouse), _read_polls(spark, args)
    )


@command(
    POLLS,
    TOPOLOGY,
    WAREHOUSE,
    ONE_LINE,
    *DATABASE,
    option(
        "--jdbc-table",
        "the database table whose rows to replace",
        default="topology_flags",
    ),
)
def save_flags(spark: SparkSession, args: Namespace) -> None:
    """Save each house's flag and feeder to the topology flag table and an optional database."""
    warehouse = Warehouse(spark, args.warehouse)
    devices = get_latest_devices(_read_topology_lines(spark, args))
    households.save_topology_flags(warehouse, _read_polls(spark, args), devices)
    if database := database_from_args(args):
        flags = warehouse.topology_flags.read()
        database.save(flags, args.jdbc_table, flags.columns)


@command(
    POLLS,
    location("--archive", "the folder of the archive"),
    option("--export-id", "a name for this export, in place of its checksum"),
    ONE_LINE,
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Add a poll export to the archive of typed readings, partitioned by day."""
    ReadingsArchive(spark, args.archive).add(_read_polls(spark, args), args.export_id)


@command(POLLS, TOPOLOGY, OUTPUT, ONE_LINE)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Run both exports through every stage, and write the red devices to red_devices."""
    red_devices = replay_export(
        _read_polls(spark, args), _read_topology_lines(spark, args), args.output
    )
    red_devices.write.parquet(f"{args.output}/red_devices")


@command(location("--lines", "the bank file, with ';' between fields"), WAREHOUSE)
def load_bank(spark: SparkSession, args: Namespace) -> None:
    """Load the SQL tutorial's bank file into the bank table."""
    bank.load_bank(
        Warehouse(spark, args.warehouse), files.read_text_lines(spark, args.lines)
    )


def _warn_if_report_has_rows(
    spark: SparkSession, description: str, report_path: str
) -> None:
    if count := spark.read.parquet(report_path).count():
        _log.warning("%s: %d, listed in %s", description, count, report_path)


def _read_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    return files.read_poll_export(spark, args.polls, line_breaks=args.line_breaks)


def _read_topology_lines(
    spark: SparkSession, args: Namespace, **options: bool
) -> DataFrame:
    return files.read_topology_export(
        spark, args.topology, line_breaks=args.line_breaks, **options
    )
