"""Warehouse tables that back the dashboard, stored under one root folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators.lookup import merge_devices_and_flags, with_node_path
from plantwatch.schemas import LOOKUP_COLUMNS, READING_COLUMNS, READING_DDL
from plantwatch.storage import folders
from plantwatch.storage.tables import (
    COMMIT_NO,
    KeyedTable,
    Table,
    create_distinct_table,
)

# Offset for rows backfilled from the poll history, so that any live message supersedes them.
MIN_WRITE_NO = -(2**63)
# Write number for flags from a running monitor, so that replayed writes cannot overwrite them.
MAX_WRITE_NO = 2**63 - 1

_LOOKUP_DEVICES_SCHEMA = """
    id string, device_type string, gnis_id string, latitude double, longitude double,
    house_id string, node_number string, upstream_device_id string, path array<string>
"""
_LOOKUP_FLAGS_SCHEMA = "id string, mer_flag float, topology_level int, write_no bigint"
_TOPOLOGY_FLAGS_SCHEMA = """
    device_of_interest string, mer_flag float, next_device_of_interest string, topology_level int
"""
_BANK_SCHEMA = (
    "line_no bigint, age int, job string, marital string, education string, balance int"
)
_QUARANTINE_SCHEMAS = {
    "messages": """
        msg_offset bigint, msg_value string, field_count int, reason string, bad_position int
    """,
    "topology_lines": """
        line_no bigint, id string, device_type string, gnis_id string, latitude string,
        longitude string, house_id string, node_number string, upstream_device_id string
    """,
    "device_json": "line string",
    "household_map": "id string, house_id string, unresolved string",
    "flag_writes": "write_no bigint, device_key string, mer_flag float, topology_level int",
    "topology_flags": _TOPOLOGY_FLAGS_SCHEMA,
    "bank_lines": "line_no bigint, raw_line string",
}


class LookupTable:
    """One row per device, with its attributes, path and current flag.

    Attributes and flags are stored separately and joined on read. Flags change every few seconds
    while attributes rarely do, so this lets either be upserted without rewriting the other.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.devices = KeyedTable(
            spark, f"{location}/devices", _LOOKUP_DEVICES_SCHEMA, key=["id"]
        )
        self.flags = KeyedTable(
            spark,
            f"{location}/flags",
            _LOOKUP_FLAGS_SCHEMA,
            key=["id"],
            order=["write_no", COMMIT_NO],
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.devices.create()
        self.flags.create()

    def set_flags(self, flags_df: DataFrame, batch: str = "") -> None:
        """Upsert `id`, `mer_flag` and `topology_level`, leaving all other columns unchanged."""
        self.flags.append(flags_df.withColumn("write_no", F.lit(MAX_WRITE_NO)), batch)

    def restate_flags(self, flags_df: DataFrame) -> None:
        """Upsert `flags_df` and clear all other flags previously written by `set_flags`."""
        existing_df = self.flags.read().filter(F.col("write_no") == MAX_WRITE_NO)
        stale_df = existing_df.filter("mer_flag IS NOT NULL").join(
            flags_df, "id", "left_anti"
        )
        self.set_flags(
            flags_df.unionByName(stale_df.select("id"), allowMissingColumns=True)
        )

    def read(self, *, devices_only: bool = False) -> DataFrame:
        """Read the lookup columns plus the `path` array; see `merge_devices_and_flags`."""
        df = merge_devices_and_flags(
            with_node_path(self.devices.read()), self.flags.read(), devices_only
        )
        return df.select(*LOOKUP_COLUMNS, "path")

    def as_sql(self) -> str:
        """Return a SQL query for the current lookup snapshot that any Spark application can run."""
        devices_sql = f"SELECT *, array_join(path, '|') AS node_path FROM ({self.devices.as_sql()})"
        join_sql = f"({devices_sql}) FULL JOIN ({self.flags.as_sql()}) USING (id)"
        return f"SELECT {', '.join(LOOKUP_COLUMNS)} FROM {join_sql}"


class Warehouse:
    """The lookup, household, topology flag and bank tables, plus a quarantine table per input.

    If `database` is set, the lookup and household tables are also published as views in that
    database of the Spark catalog.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        if not root:
            raise ValueError("the warehouse needs a location")
        if database is not None and not database.isidentifier():
            raise ValueError(f"{database!r} is no plain name for a database")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    @property
    def lookup(self) -> LookupTable:
        return LookupTable(self.spark, f"{self.root}/lookup")

    @property
    def households(self) -> KeyedTable:
        """Each modem's last written reading with both rule flags."""
        return KeyedTable(
            self.spark,
            f"{self.root}/household_info",
            f"{READING_DDL}, msg_offset bigint",
            key=["equip_addr"],
            order=["msg_offset", COMMIT_NO],
        )

    @property
    def topology_flags(self) -> KeyedTable:
        """Each house's flag and its next upstream device."""
        location = f"{self.root}/topology_flags"
        return KeyedTable(
            self.spark, location, _TOPOLOGY_FLAGS_SCHEMA, key=["device_of_interest"]
        )

    @property
    def bank(self) -> Table:
        """Accounts loaded from the tutorial's bank file."""
        return Table(self.spark, f"{self.root}/bank", _BANK_SCHEMA)

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table that holds rejected rows from `source` for repair."""
        return create_distinct_table(
            self.spark, f"{self.root}/quarantine/{source}", _QUARANTINE_SCHEMAS[source]
        )

    def tables(self) -> list[Table]:
        """List all warehouse tables for maintenance."""
        lookup_tables = [self.lookup.devices, self.lookup.flags]
        quarantine_tables = map(self.quarantine, _QUARANTINE_SCHEMAS)
        return [
            *lookup_tables,
            self.households,
            self.topology_flags,
            self.bank,
            *quarantine_tables,
        ]

    def job_folder(self, job: str) -> str:
        """Return the folder for a streaming job's checkpoints, state and job-specific tables."""
        return f"{self.root}/jobs/{job}"

    def create(self) -> None:
        """Create the lookup and household tables if they do not exist."""
        self.lookup.create()
        self.households.create()
        if self.database:
            location = folders.qualify_path(self.spark, f"{self.root}/catalog").replace(
                "'", r"\'"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'"
            )
        self.publish_views()

    def publish_views(self) -> None:
        """Point the views in `database`, if set, at the current table snapshots.

        Streaming jobs call this after each micro-batch, so every session that shares the catalog
        automatically sees the latest data and never a partial batch.
        """
        if not self.database:
            return
        households_sql = (
            f"SELECT {', '.join(READING_COLUMNS)} FROM ({self.households.as_sql()})"
        )
        for name, query in {
            "lookup": self.lookup.as_sql(),
            "household_info": households_sql,
        }.items():
            view = f"{self.database}.{name}"
            ddl_command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
            self.spark.sql(f"{ddl_command} VIEW {view} AS {query}")

    def read_households(self) -> DataFrame:
        """Read the household table without the internal `msg_offset` column."""
        return self.households.read().select(*READING_COLUMNS)

    def register_views(self) -> None:
        """Register the current table snapshots as temporary views in this session."""
        self.lookup.read().drop("path").createOrReplaceTempView("lookup")
        self.read_households().createOrReplaceTempView("household_info")
        self.topology_flags.read().createOrReplaceTempView("topology_flags")
        self.bank.read().createOrReplaceTempView("bank")
