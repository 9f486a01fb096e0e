"""Streaming jobs that track message-level changes for each house and modem.

Each output row is appended once. A late message is merged into the history of its house or modem,
and only the affected output rows are retracted and re-emitted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.operators.counters import counter_changes, first_and_last
from plantwatch.operators.devices import get_latest_devices, get_mapped_houses
from plantwatch.operators.health import HOUSE_MODEM_KEYS, MODEM_FLAGS_DDL
from plantwatch.operators.keyed import join_skewed, get_latest_per_key
from plantwatch.operators.readings import filter_has_house_id, message_readings
from plantwatch.operators.spells import (
    SESSION_FRAGMENTS_DDL,
    to_session_fragments,
    merge_session_fragments,
    compute_session_totals,
)
from plantwatch.operators.timeline import flag_transitions
from plantwatch.storage.scratch import materialize, materialize_with_metrics
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.base import MicroBatchJob, TopologyAwareJob
from plantwatch.streaming.history import KeyHistory

_TIMED_FLAGS_SCHEMA = """
    msg_offset bigint, hse_id string, equip_addr string, received_at timestamp, mer_flag int
"""
_COUNTS_SCHEMA = "modems bigint, red bigint, mer_flag float"


class TransitionJob(MicroBatchJob):
    """Appends an event whenever a house modem's flag changes between green and red."""

    name = "transitions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.modems = KeyHistory(
            self._table,
            "modems",
            _TIMED_FLAGS_SCHEMA,
            keys=HOUSE_MODEM_KEYS,
            position="msg_offset",
            condense=lambda readings: get_latest_per_key(
                readings, HOUSE_MODEM_KEYS, ["msg_offset"]
            ),
        )
        schema = f"{_TIMED_FLAGS_SCHEMA}, previous_offset bigint"
        self.transitions = self._revisable_table("transitions", schema, "msg_offset")

    def process(self, rows: DataFrame, batch: str) -> None:
        revision = self.modems.add(
            filter_has_house_id(message_readings(rows)), batch
        ).map(DataFrame.distinct)
        self.transitions.revise(*revision.map(flag_transitions), batch)

    def result(self) -> DataFrame:
        return self.transitions.read()


class CounterChangeJob(TopologyAwareJob, MicroBatchJob):
    """Appends a mapped house's incremental counters after each of its readings."""

    name = "counter_changes"
    topology_schema = "hse_id string"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.houses = KeyHistory(
            self._table,
            "houses",
            MODEM_FLAGS_DDL,
            keys=["hse_id"],
            position="msg_offset",
            condense=first_and_last,
        )
        schema = (
            f"msg_offset bigint, hse_id string, equip_addr string, {_COUNTS_SCHEMA}"
        )
        self.changes = self._revisable_table("changes", schema, "msg_offset")

    def _condense_topology(self, lines: DataFrame) -> DataFrame:
        return get_mapped_houses(get_latest_devices(lines))

    def process(self, rows: DataFrame, batch: str) -> None:
        mapped = join_skewed(
            message_readings(rows), self.cached_topology(), ["hse_id"], "left_semi"
        )
        revision = self.houses.add(mapped, batch).map(DataFrame.distinct)
        self.changes.revise(*revision.map(counter_changes), batch)

    def result(self) -> DataFrame:
        return self.changes.read()


class SessionJob(MicroBatchJob):
    """Sessionizes readings by house, closing a session after `timeout_seconds` of inactivity.

    Only `open_spells` holds active state. Expired sessions are appended to `spells`. If a late
    reading belongs to an expired session, only that session is reopened from the `readings` log.
    """

    name = "spells"

    def __init__(self, warehouse: Warehouse, timeout_seconds: int = 60):
        super().__init__(warehouse)
        if timeout_seconds < 1:
            raise ValueError(
                f"the timeout must be at least a second, not {timeout_seconds}"
            )
        self._timeout_seconds = timeout_seconds
        self._timeout = timedelta(seconds=timeout_seconds)
        self.readings = self._table("readings", _TIMED_FLAGS_SCHEMA, sort_by=["hse_id"])
        self.open_spells = self._table("open_spells", SESSION_FRAGMENTS_DDL)
        schema = f"hse_id string, first_at timestamp, last_at timestamp, readings bigint, {_COUNTS_SCHEMA}"
        self.spells = self._revisable_table("spells", schema, "hse_id", "first_at")

    def process(self, rows: DataFrame, batch: str) -> None:
        new_readings = self._log_once(
            filter_has_house_id(message_readings(rows)), batch
        )
        fragments = to_session_fragments(new_readings).union(
            self.open_spells.read(before=batch)
        )
        # Use the last message's time, not the maximum, so one bad timestamp cannot pin stream time.
        times = new_readings.selectExpr(
            "min(received_at)", "max_by(received_at, msg_offset)"
        ).toArrow()
        min_time, stream_time = (
            F.lit(column[0].as_py()).cast("timestamp") for column in times.columns
        )
        recent = self.spells.read(before=batch).filter(
            F.col("last_at") >= min_time - self._timeout
        )
        reopened, reopened_count = materialize_with_metrics(
            self._reached(recent, new_readings), "count(*)"
        )
        if reopened_count:
            fragments = fragments.union(
                to_session_fragments(self._readings_of(reopened, batch))
            )
        merged = materialize(merge_session_fragments(fragments, self._timeout_seconds))
        expired = compute_session_totals(merged).filter(
            F.col("last_at") < stream_time - self._timeout
        )
        expired_keys = expired.select("hse_id", "first_at")
        open_fragments = join_skewed(
            merged, expired_keys, expired_keys.columns, "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self.spells.revise(
                reopened if reopened_count else None, expired, batch
            ),
            lambda: self.open_spells.replace(open_fragments, batch),
        )

    def result(self) -> DataFrame:
        return self.spells.read().union(compute_session_totals(self.open_spells.read()))

    def _log_once(self, readings: DataFrame, batch: str) -> DataFrame:
        """Deduplicate readings against the log, then append and return the new ones."""
        new_readings = readings.select(self.readings.schema.names).distinct()
        if self.readings.is_written():
            new_readings = materialize(new_readings)
            logged = self.readings.read(
                matching=new_readings.select("msg_offset"), before=batch
            )
            new_readings = new_readings.join(logged, "msg_offset", "left_anti")
        return self.readings.append(new_readings, batch)

    def _reached(self, sessions: DataFrame, new_readings: DataFrame) -> DataFrame:
        """Return expired sessions within the timeout of their house's range of new arrival times."""
        time_bounds = new_readings.groupBy("hse_id").agg(
            (F.min("received_at") - self._timeout).alias("since"),
            (F.max("received_at") + self._timeout).alias("until"),
        )
        return sessions.join(time_bounds, "hse_id").filter(
            "last_at >= since AND first_at <= until"
        )

    def _readings_of(self, sessions: DataFrame, batch: str) -> DataFrame:
        logged = self.readings.read(matching=sessions.select("hse_id"), before=batch)
        joined = join_skewed(
            logged, sessions.select("hse_id", "first_at", "last_at"), ["hse_id"]
        )
        return joined.filter("received_at BETWEEN first_at AND last_at").select(
            logged.columns
        )
