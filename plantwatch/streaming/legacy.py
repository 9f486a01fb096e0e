"""Legacy monitoring jobs for each topology level; see `operators.counters`.

Use `HealthMonitor` for new deployments. These jobs reproduce the original results, bugs included.
Each micro-batch reads state only for its own modems and their houses and feeders, not for other
modems in the same house or other houses on the same feeder.
"""

from pyspark.sql import Column, DataFrame

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.times import arrival_slot
from plantwatch.operators import counters
from plantwatch.operators.devices import get_latest_devices
from plantwatch.operators.health import (
    HOUSE_MODEM_KEYS,
    get_primary_households,
    with_health_flag,
)
from plantwatch.operators.keyed import build_key_filter, get_latest_per_key
from plantwatch.operators.readings import message_readings
from plantwatch.storage.scratch import materialize
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.base import MicroBatchJob, TopologyAwareJob
from plantwatch.streaming.ingest import ingest_messages


class HouseCounterJob(TopologyAwareJob, MicroBatchJob):
    """Level 0: maintains incremental counters for each mapped house."""

    name = "house_counters"
    topology_schema = "hse_id string, household_id string, feeder_id string"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.marks = self._table(
            "marks",
            counters.MODEM_SNAPSHOTS_DDL,
            merge=counters.merge_marks,
            sort_by=["hse_id"],
        )
        self.houses = self._keyed_table(
            "houses", counters.HOUSE_COUNTERS_DDL, key=["hse_id"]
        )

    def _condense_topology(self, lines: DataFrame) -> DataFrame:
        return get_primary_households(get_latest_devices(lines))

    def process(self, rows: DataFrame, batch: str) -> None:
        self._count_houses(rows, batch, slot=None)

    def result(self) -> DataFrame:
        houses = with_health_flag(self.houses.read())
        mapped = houses.join(self.topology.read(), "hse_id", "left_semi")
        return mapped.select("hse_id", "modems", "red", "mer_flag", "last_equip_addr")

    def _count_houses(
        self, messages: DataFrame, batch: str, slot: Column | None
    ) -> tuple[DataFrame | None, DataFrame]:
        """Update the affected houses and return their old (initially None) and new counters."""
        snapshots = self.marks.append(
            counters.compute_modem_snapshots(message_readings(messages), slot), batch
        )
        if not self.houses.is_written(before=batch):
            return None, self.houses.upsert(
                counters.compute_house_counters(self.marks.read()), batch
            )
        old_snapshots = self.marks.read(
            matching=snapshots.select(*HOUSE_MODEM_KEYS), before=batch
        )
        old_counts = self.houses.read(matching=snapshots.select("hse_id"), before=batch)
        return old_counts, self.houses.upsert(
            counters.update_house_counters(old_counts, old_snapshots, snapshots), batch
        )


class FeederCounterJob(HouseCounterJob):
    """Level 1: rolls house counters up to their feeder device after each batch."""

    name = "feeder_counters"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.feeders = self._keyed_table(
            "feeders", counters.FEEDER_COUNTERS_DDL, key=["device_id"]
        )

    def process(self, rows: DataFrame, batch: str) -> None:
        old_counts, new_counts = self._count_houses(rows, batch, arrival_slot())
        if old_counts is None:
            houses = new_counts.join(self.topology.read(), "hse_id")
            old_feeders = None
            feeders = counters.compute_feeder_counters(houses)
        else:
            topology = self.cached_topology().transform(
                build_key_filter(new_counts.select("hse_id"))
            )
            houses = materialize(new_counts.join(topology, "hse_id"))
            old_counts = old_counts.join(houses.select(topology.columns), "hse_id")
            feeder_ids = houses.selectExpr("feeder_id AS device_id")
            old_feeders = self.feeders.read(matching=feeder_ids, before=batch)
            feeders = counters.update_feeder_counters(old_feeders, old_counts, houses)
        self._write_flags(
            houses, old_feeders, self.feeders.upsert(feeders, batch), batch
        )

    def result(self) -> DataFrame:
        return with_health_flag(
            self.feeders.read().select("device_id", "modems", "red")
        )

    def _write_flags(
        self,
        houses: DataFrame,
        old_feeders: DataFrame | None,
        feeders: DataFrame,
        batch: str,
    ) -> None:
        """Hook to update the lookup table from a batch's houses and old and new feeder counters."""


class SecondLevelCounterJob(FeederCounterJob):
    """Level 2: computes counters, still keyed by level-1 device, and writes their lookup flags."""

    name = "second_level_counters"

    def result(self) -> DataFrame:
        return counters.compute_second_level_counters(self.feeders.read())

    def _write_flags(
        self,
        houses: DataFrame,
        old_feeders: DataFrame | None,
        feeders: DataFrame,
        batch: str,
    ) -> None:
        flags = _build_lookup_flags(
            counters.compute_second_level_counters(feeders), "device_id", 2
        )
        self.warehouse.lookup.set_flags(flags, batch)


class LegacyMonitor(FeederCounterJob):
    """Maintains all three levels and the household table, using the legacy flag rules.

    Level 0 flags the household. Level 1 flags the household of the feeder's last reporting house
    rather than the feeder itself. Level 2 flags the feeder. Per ID, the highest level takes precedence.
    """

    name = "legacy_health"

    def process(self, rows: DataFrame, batch: str) -> None:
        update_counters = super().process
        run_concurrently(
            self.spark,
            lambda: ingest_messages(self.warehouse, rows, batch),
            lambda: update_counters(rows, batch),
        )

    def result(self) -> DataFrame:
        """Return the lookup table flags read by the dashboard."""
        lookup = self.warehouse.lookup.read()
        return lookup.select(
            "id", "device_type", "house_id", "mer_flag", "topology_level"
        )

    def _write_flags(
        self,
        houses: DataFrame,
        old_feeders: DataFrame | None,
        feeders: DataFrame,
        batch: str,
    ) -> None:
        flags = _build_lookup_flags(houses, "household_id", 0)
        flags = flags.union(_build_lookup_flags(feeders, "last_report.household_id", 1))
        if old_feeders is not None:
            # Restore the previous reporting house's level-0 flag, unless it is still the latest.
            prev_reporters = materialize(
                old_feeders.select("last_report.hse_id", "last_report.household_id")
            )
            prev_reporters = self.houses.read(
                matching=prev_reporters.select("hse_id")
            ).join(prev_reporters, "hse_id")
            flags = materialize(
                flags.union(_build_lookup_flags(prev_reporters, "household_id", 0))
            )
            # A household can also be a feeder, in which case its level-2 flag takes precedence.
            feeders = feeders.union(
                self.feeders.read(matching=flags.selectExpr("id AS device_id"))
            )
        flags = flags.union(
            _build_lookup_flags(
                counters.compute_second_level_counters(feeders), "device_id", 2
            )
        )
        self.warehouse.lookup.set_flags(
            get_latest_per_key(flags, ["id"], ["topology_level"]), batch
        )


def _build_lookup_flags(counts: DataFrame, id_column: str, level: int) -> DataFrame:
    flagged = with_health_flag(counts)
    return flagged.selectExpr(
        f"{id_column} AS id", "mer_flag", f"{level} AS topology_level"
    )
