"""Long-term archive of typed, flagged poll readings, partitioned by UTC day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.times import utc_day
from plantwatch.operators.keyed import join_skewed
from plantwatch.operators.readings import accepted, parse_polls, get_rejected_records
from plantwatch.schemas import READING_COLUMNS, READING_DDL
from plantwatch.storage import folders
from plantwatch.storage.tables import KeyedTable, create_distinct_table

_READINGS_SCHEMA = f"export_id string, poll_no bigint, poll_time timestamp, {READING_DDL}, poll_day date"
_QUARANTINE_SCHEMA = """
    export_id string, poll_no bigint, record array<string>, reason string, bad_position int
"""
_MANIFEST_SCHEMA = """
    poll_day date, readings bigint, modems bigint, red_readings bigint,
    bad_wiring_readings bigint, first_poll_no bigint, last_poll_no bigint
"""
# Row numbering restarts in every export, so poll_no alone is not a unique key.
_KEY_COLUMNS = ("export_id", "poll_no")


class ReadingsArchive:
    """Archived readings under one folder, with a `quarantine` table and a daily `manifest`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = f"{folder}/readings"
        self.quarantine = create_distinct_table(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        self.manifest = KeyedTable(
            spark, f"{folder}/manifest", _MANIFEST_SCHEMA, key=["poll_day"]
        )

    def add(self, polls: DataFrame, export_id: str | None = None) -> None:
        """Append an export's unarchived readings and recompute the manifest for its days.

        Partitions are appended to, not overwritten, because exports include late-arriving rows.
        Only the affected partitions are read, so the cost does not grow with the archive.
        `export_id` defaults to a checksum of all rows in the export.
        """
        parsed = parse_polls(polls).withColumn(
            "export_id", F.lit(export_id or _checksum(polls))
        )
        readings = accepted(parsed).select(
            *_KEY_COLUMNS,
            "poll_time",
            *READING_COLUMNS,
            utc_day("poll_time").alias("poll_day"),
        )
        partition_filter = F.lit(True)
        if folders.exists(self.spark, self.location):
            partition_filter = _build_day_filter(readings)
            archived_keys = self.read().filter(partition_filter).select(*_KEY_COLUMNS)
            readings = join_skewed(readings, archived_keys, _KEY_COLUMNS, "left_anti")
        run_concurrently(
            self.spark,
            lambda: self._append(readings),
            lambda: self.quarantine.append(get_rejected_records(parsed)),
        )
        self.manifest.upsert(
            _aggregate_daily_counts(self.read().filter(partition_filter))
        )

    def read(self) -> DataFrame:
        """Read all archived readings. Filtering on `poll_day` prunes partitions."""
        return self.spark.read.schema(_READINGS_SCHEMA).parquet(self.location)

    def _append(self, readings: DataFrame) -> None:
        # Rebalance to avoid small files while still splitting a large day across many tasks.
        writer = readings.hint("rebalance", "poll_day").write.partitionBy("poll_day")
        writer.mode("append").parquet(self.location)


def _checksum(polls: DataFrame) -> str:
    hash_sum = F.sum(F.xxhash64(*polls.columns).cast("decimal(38)"))
    return polls.agg(F.hex(F.xxhash64(hash_sum))).first()[0]


def _build_day_filter(readings: DataFrame) -> Column:
    """Build a filter for the days in `readings`. Two-digit poll years bound the collected list."""
    days = [row.poll_day for row in readings.select("poll_day").distinct().collect()]
    day_col = F.col("poll_day")
    return day_col.isin([day for day in days if day]) | (
        day_col.isNull() & F.lit(None in days)
    )


def _aggregate_daily_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("poll_day").agg(
        F.expr("count(*) AS readings"),
        F.expr("count(DISTINCT equip_addr) AS modems"),
        F.expr("sum(mer_flag) AS red_readings"),
        F.expr("sum(inhome_wiring_flag) AS bad_wiring_readings"),
        F.expr("min(poll_no) AS first_poll_no"),
        F.expr("max(poll_no) AS last_poll_no"),
    )
