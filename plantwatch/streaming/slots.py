"""Jobs that report once per batch, where a batch is a 10-second slot of arrival time.

A trigger may fire in the middle of a slot, so a slot's output is appended only when the slot has
closed. Late messages for a closed slot are never dropped: each is merged into the history of its
modem and devices, or of its slot, and only the affected rows are updated.
"""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.times import arrival_slot, slot_start
from plantwatch.operators.devices import get_latest_devices
from plantwatch.operators.health import (
    DEVICE_COUNTS_DDL,
    DEVICE_LEVEL_KEYS,
    HOUSE_LINKS_DDL,
    HOUSE_MODEM_KEYS,
    LEVELS,
    MODEM_FLAGS_DDL,
    build_house_links,
    with_health_flag,
)
from plantwatch.operators.keyed import (
    can_broadcast,
    join_skewed,
    broadcast_if_small,
    get_latest_per_key,
    sum_columns,
    get_top_n_per_key,
)
from plantwatch.operators.readings import (
    filter_has_house_id,
    message_readings,
    parse_lines,
)
from plantwatch.operators.timeline import (
    count_changes,
    compute_net_changes,
    running_counts,
)
from plantwatch.schemas import READING_DDL
from plantwatch.storage.scratch import materialize, materialize_with_metrics
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.base import MicroBatchJob, TopologyAwareJob
from plantwatch.streaming.history import KeyHistory, Revision

OPEN_SLOTS = 2

# Caps the size of each offset set a task holds, regardless of slot volume. Must fit in a smallint.
_OFFSETS_PER_BLOCK = 4096


class SlotJob(MicroBatchJob):
    """Base class for jobs that process closed slots. Events of open slots are buffered in `waiting`.

    A slot closes once the message with the highest offset is at least `open_slots` slots later, so
    a future-dated timestamp cannot advance the cutoff permanently. All slots close at the end of a
    bounded run.
    """

    event_columns: str

    def __init__(self, warehouse: Warehouse, open_slots: int = OPEN_SLOTS):
        super().__init__(warehouse)
        if open_slots < 1:
            raise ValueError(f"at least one slot must stay open, not {open_slots}")
        self._open_slots = open_slots
        self._event_schema = f"slot bigint, msg_offset bigint, {self.event_columns}"
        self.waiting = self._table("waiting", self._event_schema)

    @abstractmethod
    def _events(self, messages: DataFrame) -> DataFrame:
        """Convert each message to an event. The input already has a `slot` column."""

    @abstractmethod
    def _close(self, events: DataFrame, step: str) -> None:
        """Write the output for materialized events, labelling the writes with `step`."""

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        buffered = self.waiting.read()
        new_events = self._events(batch_df.withColumn("slot", arrival_slot())).select(
            buffered.columns
        )
        events, current_slot = materialize_with_metrics(
            buffered.union(new_events), "max_by(slot, msg_offset)"
        )
        is_open = F.col("slot") > current_slot - self._open_slots
        self._advance(events.where(~is_open), events.where(is_open))

    def catch_up(self, source: DataFrame) -> None:
        super().catch_up(source)
        self.close_all_slots()

    def close_all_slots(self) -> None:
        """Flush all open slots. The job must not be running."""
        buffered = self.waiting.read()
        if not buffered.isEmpty():
            self._advance(buffered, buffered.limit(0))

    def _advance(self, closed_events: DataFrame, open_events: DataFrame) -> None:
        # The label changes only with the final write, so the next step overwrites a failed one.
        self._close(closed_events, f"step-{self.waiting.version()}")
        self.waiting.replace(open_events)


class _RollupHistoryJob(TopologyAwareJob, SlotJob):
    """Tracks per-device counts across slots incrementally, using only deltas."""

    event_columns = "hse_id string, equip_addr string, mer_flag int"
    topology_schema = HOUSE_LINKS_DDL
    levels = LEVELS

    def __init__(self, warehouse: Warehouse, open_slots: int = OPEN_SLOTS):
        super().__init__(warehouse, open_slots=open_slots)
        make_history = partial(KeyHistory, self._table, position="slot")
        flags_schema = f"{MODEM_FLAGS_DDL}, slot bigint"
        deltas_schema = "device_id string, topology_level int, slot bigint, joined bigint, moved bigint"
        self.modems = make_history(
            "modems", flags_schema, keys=HOUSE_MODEM_KEYS, condense=_get_latest_flags
        )
        self.devices = make_history(
            "devices",
            deltas_schema,
            keys=DEVICE_LEVEL_KEYS,
            condense=_sum_device_deltas,
        )

    @abstractmethod
    def _report(self, timeline: Revision, slots: DataFrame, step: str) -> None:
        """Write the output, given the changed `running_counts` and one row per slot and level."""

    def snapshot(self) -> DataFrame:
        """Return the counts and health flag per device and level as of the latest closed slot."""
        totals = self.devices.digest.read()
        return with_health_flag(
            totals.selectExpr(*DEVICE_LEVEL_KEYS, "joined modems", "moved red")
        )

    def _condense_topology(self, topology_rows: DataFrame) -> DataFrame:
        return build_house_links(get_latest_devices(topology_rows), self.levels)

    def _events(self, messages: DataFrame) -> DataFrame:
        """Parse messages. Invalid ones get a null house ID but still mark their slot as non-empty."""
        return parse_lines(messages).withColumn(
            "hse_id", F.expr("IF(valid, hse_id, NULL)")
        )

    def _close(self, events: DataFrame, step: str) -> None:
        flags = self.modems.add(
            _get_latest_flags_per_slot(filter_has_house_id(events)), step
        ).map(_get_latest_flags_per_slot)
        modem_deltas = flags.map(
            partial(count_changes, period="slot", order="msg_offset")
        )
        house_deltas = compute_net_changes(
            modem_deltas.difference("joined", "moved"), "hse_id", "slot"
        )
        linked_deltas = join_skewed(house_deltas, self.cached_topology(), ["hse_id"])
        device_deltas = self.devices.add(
            compute_net_changes(linked_deltas, *DEVICE_LEVEL_KEYS, "slot"), step
        )
        level = F.explode(F.lit(list(self.levels)))
        slots = events.select("slot").distinct().withColumn("topology_level", level)
        self._report(
            device_deltas.map(partial(running_counts, period="slot")), slots, step
        )


def _get_latest_flags_per_slot(readings: DataFrame) -> DataFrame:
    return get_latest_per_key(readings, [*HOUSE_MODEM_KEYS, "slot"], ["msg_offset"])


def _get_latest_flags(flags: DataFrame) -> DataFrame:
    return flags.groupBy(*HOUSE_MODEM_KEYS).agg(
        F.expr("max(msg_offset) AS msg_offset"),
        F.expr("max_by(mer_flag, msg_offset) AS mer_flag"),
        F.expr("max(slot) AS slot"),
    )


def _sum_device_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*DEVICE_LEVEL_KEYS).agg(
        F.expr("max(slot) AS slot"), *sum_columns("joined", "moved")
    )


class AlertJob(_RollupHistoryJob):
    """Raises an alert when a batch turns a device from green to red, and clears it on recovery."""

    name = "alerts"
    levels = (1, 2)

    def __init__(self, warehouse: Warehouse, open_slots: int = OPEN_SLOTS):
        super().__init__(warehouse, open_slots)
        schema = f"slot bigint, alert string, {DEVICE_COUNTS_DDL}"
        self.alerts = self._revisable_table(
            "alerts", schema, "slot", *DEVICE_LEVEL_KEYS
        )

    def _report(self, timeline: Revision, slots: DataFrame, step: str) -> None:
        alert = F.expr("IF(is_red, 'raised', 'cleared')")
        transitions = timeline.map(lambda counts: counts.where("is_red <> was_red"))
        self.alerts.revise(
            *transitions.map(lambda df: df.withColumn("alert", alert)), step
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            *DEVICE_LEVEL_KEYS, slot_start(), "alert", "modems", "red"
        )


class SnapshotJob(_RollupHistoryJob):
    """Maintains a snapshot of all devices and the per-level totals after each batch.

    Each batch stores only its deltas to the totals, so unchanged devices add no cost.
    """

    name = "snapshots"

    def __init__(self, warehouse: Warehouse, open_slots: int = OPEN_SLOTS):
        super().__init__(warehouse, open_slots)
        schema = "slot bigint, topology_level int, appeared bigint, reddened bigint"
        self.moves = self._table("moves", schema, merge=self._totals)

    def _report(self, timeline: Revision, slots: DataFrame, step: str) -> None:
        delta_exprs = [
            "int(is_new) AS appeared",
            "int(is_red) - int(was_red) AS reddened",
        ]
        deltas = timeline.map(lambda df: df.selectExpr(*slots.columns, *delta_exprs))
        deltas = deltas.difference("appeared", "reddened").union(
            slots.selectExpr("*", "0", "0")
        )
        self.moves.append(self._totals(deltas), step)

    def result(self) -> DataFrame:
        cumulative_window = Window.partitionBy("topology_level").orderBy("slot")
        return self.moves.read().select(
            slot_start(),
            "topology_level",
            F.sum("appeared").over(cumulative_window).alias("devices"),
            F.sum("reddened").over(cumulative_window).alias("red_devices"),
        )

    @staticmethod
    def _totals(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("slot", "topology_level").agg(
            *sum_columns("appeared", "reddened")
        )


class StatePreviewJob(_RollupHistoryJob):
    """Stores each level's first devices by ID after every batch, and prints them if `show` is set.

    Devices are never removed from the state, so the only candidates are those previewed before and
    the first devices changed in each slot. The rest of the state is never read.
    """

    name = "state_preview"
    _PLACES = "slot bigint, topology_level int, place int, device_id string"

    def __init__(
        self,
        warehouse: Warehouse,
        row_limit: int = 10,
        show: bool = False,
        open_slots: int = OPEN_SLOTS,
    ):
        super().__init__(warehouse, open_slots)
        self._row_limit, self._show = row_limit, show
        self.slots = self._table("slots", "slot bigint, topology_level int")
        schema = f"{self._PLACES}, modems bigint, red bigint"
        self.previews = self._revisable_table(
            "previews", schema, "slot", "topology_level", "place"
        )

    def _report(self, timeline: Revision, slots: DataFrame, step: str) -> None:
        (first_slot,) = self.slots.append(slots, step).agg(F.min("slot")).first()
        slots = self.slots.read()
        is_affected = F.col("slot") >= first_slot
        (previous_slot,) = slots.where(~is_affected).agg(F.max("slot")).first()
        old_previews = self.previews.read(before=step).where(
            is_affected | (F.col("slot") == previous_slot)
        )
        changed_devices = get_top_n_per_key(
            timeline.new, slots.columns, ["device_id"], self._row_limit
        )
        candidates = changed_devices.select(*slots.columns, "device_id")
        candidates = candidates.union(old_previews.select(candidates.columns))
        candidates = candidates.unionByName(
            slots.where(is_affected), allowMissingColumns=True
        )
        by_level = candidates.groupBy("topology_level")
        limit = self._row_limit
        ranked = by_level.applyInPandas(
            lambda pdf: _rank_cumulative_smallest_ids(limit, pdf), self._PLACES
        )
        ranked = materialize(ranked.where(is_affected))

        deltas = self.devices.log.read(
            matching=ranked.select(*DEVICE_LEVEL_KEYS).distinct()
        )
        zero_deltas = ranked.selectExpr(
            *DEVICE_LEVEL_KEYS, "slot", "0 AS joined", "0 AS moved"
        )
        new_previews = ranked.join(
            running_counts(deltas.union(zero_deltas), "slot"),
            [*DEVICE_LEVEL_KEYS, "slot"],
        )
        written = self.previews.revise(
            old_previews.where(is_affected), new_previews, step
        )
        if self._show:
            newest_first = written.orderBy(F.desc("slot"), "topology_level", "place")
            self._shown(newest_first).show(
                len(self.levels) * self._row_limit, truncate=False
            )

    def result(self) -> DataFrame:
        return self._shown(self.previews.read())

    @staticmethod
    def _shown(previews: DataFrame) -> DataFrame:
        return with_health_flag(
            previews.select(slot_start(), *previews.drop("slot").columns)
        )


def _rank_cumulative_smallest_ids(limit: int, candidates: pd.DataFrame) -> pd.DataFrame:
    """For each slot of one level, rank the `limit` smallest device IDs seen so far.

    Each slot is expected to have only a few candidates.
    """
    smallest_ids, ranked_rows = [], []
    for (slot, level), ids in candidates.groupby(["slot", "topology_level"])[
        "device_id"
    ]:
        smallest_ids = sorted({*smallest_ids, *ids.dropna()})[:limit]
        ranked_rows += [
            (slot, level, rank, device_id)
            for rank, device_id in enumerate(smallest_ids, 1)
        ]
    return pd.DataFrame(
        ranked_rows, columns=["slot", "topology_level", "place", "device_id"]
    )


class BatchValidationJob(SlotJob):
    """Strict ingestion: one malformed line rejects its whole batch, but not later batches.

    Accepted batches are written to `readings`. All messages of rejected batches are quarantined in
    `held_back`.
    """

    name = "batch_gate"
    event_columns = "received_at timestamp, msg_value string, invalid boolean"

    def __init__(self, warehouse: Warehouse, open_slots: int = OPEN_SLOTS):
        super().__init__(warehouse, open_slots)
        summary_schema = "slot bigint, messages bigint, invalid_messages bigint, first_invalid_offset bigint"
        readings_schema = f"{self._event_schema}, {READING_DDL}"
        key_columns = ("slot", "msg_offset")
        self.fates = self._revisable_table("fates", summary_schema, "slot")
        self.readings = self._revisable_table("readings", readings_schema, *key_columns)
        self.held_back = self._revisable_table(
            "held_back", self._event_schema, *key_columns
        )

    def _events(self, messages: DataFrame) -> DataFrame:
        return parse_lines(messages).withColumn("invalid", F.expr("NOT valid"))

    def _close(self, events: DataFrame, step: str) -> None:
        events, summary, failed_slots = _validate_slots(events)
        old_summary = self.fates.read(matching=summary.select("slot"), before=step)
        old_accepted = old_rejected = None
        if old_summary.isEmpty():
            old_summary = None
        else:
            old_accepted = self.readings.read(
                matching=old_summary.select("slot"), before=step
            )
            old_rejected = self.held_back.read(
                matching=old_summary.select("slot"), before=step
            )
            events = events.union(old_accepted.select(events.columns)).union(
                old_rejected
            )
            events, summary, failed_slots = _validate_slots(materialize(events))
        rejected = join_skewed(events, failed_slots, ["slot"], "left_semi")
        accepted = join_skewed(events, failed_slots, ["slot"], "left_anti").selectExpr(
            "*", "msg_value AS line"
        )
        accepted = message_readings(accepted).withColumnRenamed("line", "msg_value")
        run_concurrently(
            self.spark,
            lambda: self.fates.revise(old_summary, summary, step),
            lambda: self.readings.revise(old_accepted, accepted, step),
            lambda: self.held_back.revise(old_rejected, rejected, step),
        )

    def result(self) -> DataFrame:
        return self.fates.read().select(
            slot_start(),
            "messages",
            "invalid_messages",
            "first_invalid_offset",
            F.expr("invalid_messages = 0 AS accepted"),
        )


def _validate_slots(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the deduplicated events, the per-slot validation summary and the failed slots.

    `events` must be materialized. Validation does not read the raw lines. Only a slot with fewer
    distinct offsets than messages can contain duplicates, which inflate its counts but do not
    affect whether it fails.
    """
    summary, failed_count, suspect_count = materialize_with_metrics(
        _summarize_slots_with_duplicate_check(events),
        "count_if(invalid_messages > 0)",
        "count_if(suspect)",
    )
    if suspect_count:
        events = materialize(
            _deduplicate_events(
                events, summary.where("suspect").select("slot"), suspect_count
            )
        )
        summary = materialize(_summarize_validation(events))
    failed_slots = summary.where("invalid_messages > 0").select("slot")
    return events, summary, broadcast_if_small(failed_slots, failed_count)


def _summarize_slots_with_duplicate_check(events: DataFrame) -> DataFrame:
    """Summarize each slot, flagging it as `suspect` if it has fewer distinct offsets than messages.

    Messages that arrive together have adjacent offsets, so aggregating by offset block lets a task
    shuffle one row per block instead of one per message.
    """
    block = F.expr(f"msg_offset DIV {_OFFSETS_PER_BLOCK} AS block")
    offset_count = F.expr(
        f"size(collect_set(smallint(msg_offset % {_OFFSETS_PER_BLOCK}))) AS offsets"
    )
    return (
        _summarize_validation(events, offset_count, by=["slot", block])
        .groupBy("slot")
        .agg(
            *sum_columns("messages", "invalid_messages"),
            F.expr("min(first_invalid_offset) AS first_invalid_offset"),
            F.expr("sum(offsets) < sum(messages) AS suspect"),
        )
    )


def _summarize_validation(
    events: DataFrame, *extra_aggs: Column, by: Sequence[Column | str] = ("slot",)
) -> DataFrame:
    return events.groupBy(*by).agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(invalid) AS invalid_messages"),
        F.expr("min(IF(invalid, msg_offset, NULL)) AS first_invalid_offset"),
        *extra_aggs,
    )


def _deduplicate_events(
    events: DataFrame, suspect_slots: DataFrame, slot_count: int
) -> DataFrame:
    """Deduplicate events. If `suspect_slots` can be broadcast, only their events are shuffled."""
    if not can_broadcast(slot_count):
        return events.distinct()
    unique_events = join_skewed(
        events, F.broadcast(suspect_slots), ["slot"], "left_anti"
    )
    return unique_events.union(
        join_skewed(
            events, F.broadcast(suspect_slots), ["slot"], "left_semi"
        ).distinct()
    )
