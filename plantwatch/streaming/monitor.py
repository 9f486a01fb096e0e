"""Monitoring job that derives red/green health flags from readings at three topology levels.

State consists of the latest flag per house and modem, and the counts per device. Each micro-batch
looks up its own modems and propagates only their deltas upstream through the cached links. It reads
and writes only the affected keys, regardless of how many other modems share a house or device.
"""

import threading
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plantwatch.operators.devices import get_latest_devices
from plantwatch.operators.health import (
    DEVICE_COUNTS_DDL,
    DEVICE_LEVEL_KEYS,
    HOUSE_LINKS_DDL,
    HOUSE_MODEM_KEYS,
    compute_house_counts,
    build_house_links,
    house_modems,
    compute_house_deltas,
    compute_level_totals,
    build_house_links_from_paths,
    with_health_flag,
)
from plantwatch.operators.keyed import build_key_filter, get_latest_per_key, sum_columns
from plantwatch.operators.readings import (
    filter_has_house_id,
    message_readings,
    poll_readings,
)
from plantwatch.storage.scratch import materialize, materialize_with_metrics
from plantwatch.storage.tables import KeyedTable
from plantwatch.storage.warehouse import MIN_WRITE_NO, Warehouse
from plantwatch.streaming.base import MicroBatchJob, TopologyAwareJob, cached
from plantwatch.streaming.ingest import ingest_messages

_HOUSE_COUNTS_SCHEMA = "hse_id string, modems bigint, red bigint"


class _ModemCountJob(MicroBatchJob):
    """Keeps modem counts consistent with the latest flag per house and modem.

    Deltas are computed against the stored flags, which are written last. Counts are therefore
    unaffected by retries, different batch boundaries or out-of-order batches.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.modems = self._modem_flags_table()

    @abstractmethod
    def _count(self, deltas: DataFrame, batch: str) -> None:
        """Apply per-house deltas to the `modems` and `red` counts."""

    def _take_in(self, latest_readings: DataFrame, batch: str) -> None:
        readings = filter_has_house_id(latest_readings).select(self.modems.schema.names)
        if self.modems.is_written():
            existing = self.modems.read(matching=readings.select(*HOUSE_MODEM_KEYS))
            deltas, delta_count = materialize_with_metrics(
                compute_house_deltas(existing, readings), "count(*)"
            )
            if delta_count:
                self._count(deltas, batch)
        else:
            self._count(compute_house_counts(readings), batch)
        self.modems.append(readings, batch)


def _apply_count_deltas(table: KeyedTable, deltas: DataFrame, batch: str) -> DataFrame:
    """Add deltas to `modems` and `red`, and return all rows matching a delta's first key column."""
    counts = deltas.select(table.schema.names)
    if table.is_written():
        counts = materialize(counts)
        existing = table.read(matching=counts.select(table.key[0]), before=batch)
        counts = (
            existing.union(counts).groupBy(table.key).agg(*sum_columns("modems", "red"))
        )
    return table.upsert(counts, batch)


class HealthMonitor(TopologyAwareJob, _ModemCountJob):
    """Maintains the household table and the health flags in the lookup table.

    The topology can be replaced at any time, even between batches of a running job. Device counts
    are then recomputed immediately from the stored state, including houses that were missing from
    the previous topology. Flags are cleared for devices left without modems.
    """

    name = "health"
    topology_schema = HOUSE_LINKS_DDL

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.devices = self._keyed_table(
            "devices", DEVICE_COUNTS_DDL, key=DEVICE_LEVEL_KEYS
        )
        self._turn = threading.Lock()

    def use_topology(self, lines: DataFrame) -> None:
        """Set or replace the topology from topology export lines."""
        self.use_links(self._condense_topology(lines))

    def use_paths(self, household_paths: DataFrame) -> None:
        """Set or replace the topology from each household's `id`, `house_id` and `path`."""
        self.use_links(build_house_links_from_paths(household_paths))

    def use_links(self, links: DataFrame) -> None:
        """Set or replace the topology from the output of `build_house_links`."""
        with self._turn:
            links = self.topology.replace(links)
            self.release_topology()
            if self.modems.is_written():
                counts = self.devices.replace(
                    compute_level_totals(
                        links, compute_house_counts(self.modems.read())
                    )
                )
                self.warehouse.lookup.restate_flags(_get_highest_level_flags(counts))

    def writer(self, source: DataFrame) -> DataStreamWriter:
        self.warehouse.create()
        return super().writer(source)

    def process(self, rows: DataFrame, batch: str) -> None:
        with self._turn:
            ingest_messages(
                self.warehouse,
                rows,
                batch,
                lambda readings: self._take_in(readings, batch),
            )

    def result(self) -> DataFrame:
        """Return the counts and health flag of every device at each level where it has modems."""
        return with_health_flag(self.devices.read())

    def _condense_topology(self, lines: DataFrame) -> DataFrame:
        return build_house_links(get_latest_devices(lines))

    def _count(self, deltas: DataFrame, batch: str) -> None:
        links = self.topology.read()
        if self.devices.is_written():
            links = self.cached_topology().transform(
                build_key_filter(deltas.select("hse_id"))
            )
        counts = _apply_count_deltas(
            self.devices, compute_level_totals(links, deltas), batch
        )
        self.warehouse.lookup.set_flags(_get_highest_level_flags(counts), batch)


def _get_highest_level_flags(counts: DataFrame) -> DataFrame:
    """Return each device's lookup table flag, taken from the highest level where it has modems."""
    flags = with_health_flag(counts).selectExpr(
        "device_id AS id", "mer_flag", "topology_level"
    )
    return get_latest_per_key(flags, ["id"], ["topology_level"])


class HouseStateJob(_ModemCountJob):
    """Maintains total and red modem counts per house, optionally bootstrapped from polls."""

    name = "house_state"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.houses = self._keyed_table("houses", _HOUSE_COUNTS_SCHEMA, key=["hse_id"])
        self.initial_houses = self._table("initial_houses", _HOUSE_COUNTS_SCHEMA)

    def bootstrap(self, polls: DataFrame) -> None:
        """Seed state from each house modem's latest poll. No-op after the first call per warehouse."""
        if self.initial_houses.is_written():
            return
        latest_polls = house_modems(poll_readings(polls), "poll_no")
        initial_modems = self.modems.append(
            latest_polls.withColumn("msg_offset", F.lit(MIN_WRITE_NO))
        )
        self.houses.replace(compute_house_counts(self.modems.read()))
        self.initial_houses.replace(compute_house_counts(initial_modems))

    def process(self, rows: DataFrame, batch: str) -> None:
        readings = message_readings(rows).select(self.modems.schema.names)
        with cached(
            get_latest_per_key(readings, HOUSE_MODEM_KEYS, ["msg_offset"])
        ) as latest_readings:
            self._take_in(latest_readings, batch)

    def result(self) -> DataFrame:
        """Return each house's counts, current flag and initial flag (null if not bootstrapped)."""
        initial_flags = with_health_flag(self.initial_houses.read())
        initial_flags = initial_flags.selectExpr("hse_id", "mer_flag AS initial_flag")
        return with_health_flag(self.houses.read()).join(
            initial_flags, "hse_id", "left"
        )

    def _count(self, deltas: DataFrame, batch: str) -> None:
        _apply_count_deltas(self.houses, deltas, batch)
