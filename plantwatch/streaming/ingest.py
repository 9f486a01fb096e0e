"""Jobs that ingest the raw feed as readings: parse, quarantine, enrich, deduplicate, upsert."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.times import utc_day
from plantwatch.operators.devices import (
    clean_lines,
    get_first_listed_devices,
    households,
)
from plantwatch.operators.health import HOUSE_MODEM_KEYS
from plantwatch.operators.keyed import build_key_filter, get_latest_per_key
from plantwatch.operators.partitions import (
    OFFSET_KEYS_DDL,
    PARTITION_KEYS,
    get_latest_across_partitions,
)
from plantwatch.operators.paths import with_two_upstream
from plantwatch.operators.readings import (
    accepted,
    message_readings,
    decode_packet_lines,
    parse_lines,
    get_rejected_records,
    require_valid,
    get_undecodable_packets,
)
from plantwatch.schemas import READING_COLUMNS, READING_DDL, SNR_COLUMN
from plantwatch.storage.scratch import materialize
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.base import (
    MicroBatchJob,
    StreamJob,
    TopologyAwareJob,
    cached,
    get_keys_to_refresh,
)


def quarantine_messages(warehouse: Warehouse, messages: DataFrame, batch: str) -> None:
    """Write a micro-batch's malformed lines to the quarantine table with the rejection reason."""
    warehouse.quarantine("messages").append(
        get_rejected_records(parse_lines(messages)), batch
    )


def ingest_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    batch: str,
    *callbacks: Callable[[DataFrame], object],
) -> None:
    """Quarantine a micro-batch's malformed lines and upsert its readings into the household table.

    The batch is parsed once, and only the malformed lines and the latest reading per house and
    modem are cached. The `callbacks` receive those readings and run concurrently with the writes.
    """
    parsed = parse_lines(messages).drop("poll_time", "received_at", "record")
    keyed = parsed.withColumns(
        {
            "bad_offset": F.expr("IF(valid, NULL, msg_offset)"),
            "msg_value": F.expr("IF(valid, NULL, msg_value)"),
        }
    )
    with cached(
        get_latest_per_key(keyed, [*HOUSE_MODEM_KEYS, "bad_offset"], ["msg_offset"])
    ) as deduped:
        readings = accepted(deduped)
        bad_lines = deduped.filter("NOT valid").select("msg_offset", "msg_value")
        run_concurrently(
            warehouse.spark,
            lambda: quarantine_messages(warehouse, bad_lines.hint("rebalance"), batch),
            lambda: warehouse.households.upsert(readings, batch),
            *[partial(callback, readings) for callback in callbacks],
        )


def _get_partition_columns(source: DataFrame) -> list[str]:
    """Return the columns, if any, that identify the topic partition `msg_offset` belongs to."""
    return [name for name in PARTITION_KEYS if name in source.columns]


class ReadingsJob(StreamJob):
    """Appends valid messages as typed, flagged readings. Fails on a malformed line if `strict`."""

    name = "readings"

    def __init__(self, warehouse: Warehouse, strict: bool = False):
        super().__init__(warehouse)
        self._valid = require_valid if strict else accepted
        self._location = f"{self.folder}/readings"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        valid = self._valid(parse_lines(source))
        readings = valid.select(
            "msg_offset", *READING_COLUMNS, "poll_time", *_get_partition_columns(source)
        )
        return readings.writeStream.format("parquet").option("path", self._location)

    def result(self) -> DataFrame:
        schema = f"msg_offset bigint, {READING_DDL}, poll_time timestamp"
        return self.spark.read.schema(schema).parquet(self._location)


class QuarantineJob(MicroBatchJob):
    """Quarantines malformed lines with the rejection reason so they can be fixed and resent."""

    name = "quarantine"

    def process(self, rows: DataFrame, batch: str) -> None:
        quarantine_messages(self.warehouse, rows, batch)

    def result(self) -> DataFrame:
        return self.warehouse.quarantine("messages").read()


class HouseholdJob(MicroBatchJob):
    """Upserts each modem's most recently written reading into the household table."""

    name = "households"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        self.warehouse.households.create()
        return super().writer(source)

    def process(self, rows: DataFrame, batch: str) -> None:
        ingest_messages(self.warehouse, rows, batch)

    def result(self) -> DataFrame:
        return self.warehouse.read_households()


class PartitionedHouseholdJob(MicroBatchJob):
    """Upserts each modem's latest reading from partitioned topics, with its message metadata.

    Any partition may be delayed or replayed, so `candidates` stores the latest reading per modem
    and partition. The overall latest is reselected from these whenever the modem reports.
    """

    name = "partitioned_households"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"{READING_DDL}, {OFFSET_KEYS_DDL}, received_at timestamp"
        self.households = self._keyed_table(
            "household_info", schema, key=["equip_addr"]
        )
        self.candidates = self._keyed_table(
            "candidates",
            f"{schema}, record_no bigint",
            key=["equip_addr", *PARTITION_KEYS],
            order=["partition_offset", "~record_no"],
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        if "record_no" not in source.columns:
            source = source.withColumn("record_no", F.lit(0))
        return super().writer(source.drop("msg_offset"))

    def process(self, rows: DataFrame, batch: str) -> None:
        changed_keys = self.candidates.upsert(message_readings(rows), batch).select(
            "equip_addr"
        )
        candidates = self.candidates.read(
            matching=get_keys_to_refresh(self.households, changed_keys)
        )
        self.households.upsert(get_latest_across_partitions(candidates), batch)

    def result(self) -> DataFrame:
        return self.households.read()


class MappedReadingsJob(TopologyAwareJob):
    """Appends one row per reading and matching household line, with its two upstream devices."""

    name = "mapped_readings"
    house_column = "house_id"
    topology_schema = """
        line_no bigint, id string, house_id string, feeder_id string, second_id string
    """
    _SCHEMA = """
        msg_offset bigint, line_no bigint, equip_addr string, hse_id string, mer_flag int,
        household_id string, first_upstream_id string, second_upstream_id string
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._location = f"{self.folder}/readings"

    def _condense_topology(self, lines: DataFrame) -> DataFrame:
        return with_two_upstream(
            households(clean_lines(lines)), get_first_listed_devices(lines)
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        matched = message_readings(source).join(
            self.cached_topology(), F.expr("hse_id = house_id")
        )
        enriched = matched.selectExpr(
            "msg_offset",
            "line_no",
            "equip_addr",
            "hse_id",
            "mer_flag",
            "id AS household_id",
            "feeder_id AS first_upstream_id",
            "second_id AS second_upstream_id",
            *_get_partition_columns(source),
        )
        return enriched.writeStream.format("parquet").option("path", self._location)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self._location)


class DeduplicationJob(MicroBatchJob):
    """Deduplicates readings by modem and poll time, keeping the first delivery.

    Duplicates are dropped on write by checking the stored readings for the same poll days. No
    watermark limits how late a duplicate can be detected, and reads are a plain scan.
    """

    name = "deduplication"
    # Duplicates cannot be identified without a poll time, so such readings are also keyed by offset.
    _MEASUREMENT = ("equip_addr", "poll_time", "untimed_offset")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"""
            msg_offset bigint, equip_addr string, poll_time timestamp, hse_id string,
            {SNR_COLUMN} float, mer_flag int, poll_day date, untimed_offset bigint
        """
        self.readings = self._revisable_table(
            "readings", schema, "poll_day", *self._MEASUREMENT
        )

    def process(self, rows: DataFrame, batch: str) -> None:
        untimed_offset = F.expr("IF(poll_time IS NULL, msg_offset, NULL)")
        key_columns = {
            "poll_day": utc_day("poll_time"),
            "untimed_offset": untimed_offset,
        }
        deduped = self._first_deliveries(
            message_readings(rows).withColumns(key_columns)
        )
        existing = None
        if self.readings.rows.is_written():
            deduped = materialize(deduped)
            existing = self.readings.read(
                matching=deduped.select(*self._MEASUREMENT), before=batch
            )
            existing = materialize(
                existing.transform(
                    build_key_filter(deduped.select("poll_day").distinct())
                )
            )
            deduped = self._first_deliveries(existing.union(deduped))
        self.readings.revise(existing, deduped, batch)

    def result(self) -> DataFrame:
        return self.readings.read().drop("poll_day", "untimed_offset")

    def _first_deliveries(self, readings: DataFrame) -> DataFrame:
        return get_latest_per_key(
            readings.select(self.readings.columns), self._MEASUREMENT, ["~msg_offset"]
        )


class PacketJob(MicroBatchJob):
    """Parses the lines in binary payloads into readings, skipping redelivered packets."""

    name = "packets"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        position_ddl = "packet_id bigint, line_index int"
        error_ddl = "msg_value string, reason string, bad_position int"
        self.packet_ids = self._table(
            "packet_ids", "packet_id bigint", sort_by=["packet_id"]
        )
        self.readings = self._table("readings", f"{position_ddl}, {READING_DDL}")
        self.bad_lines = self._table("bad_lines", f"{position_ddl}, {error_ddl}")
        self.bad_packets = self._table(
            "bad_packets", "packet_id bigint, payload binary"
        )

    def process(self, rows: DataFrame, batch: str) -> None:
        seen_ids = self.packet_ids.read(matching=rows.select("packet_id"), before=batch)
        new_packets = (
            rows.select("packet_id", "payload")
            .distinct()
            .join(seen_ids, "packet_id", "left_anti")
        )
        with cached(new_packets) as packets:
            parsed = parse_lines(decode_packet_lines(packets).filter("msg_value <> ''"))
            run_concurrently(
                self.spark,
                lambda: self.packet_ids.append(packets, batch),
                lambda: self.readings.append(accepted(parsed), batch),
                lambda: self.bad_lines.append(get_rejected_records(parsed), batch),
                lambda: self.bad_packets.append(
                    get_undecodable_packets(packets), batch
                ),
            )

    def result(self) -> DataFrame:
        return self.readings.read()
