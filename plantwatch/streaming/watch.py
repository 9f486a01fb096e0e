"""Jobs that monitor the live feed: previews, windowed counts, silent modems and heavy hitters.

The window jobs store each batch's partial aggregates, which are merged when the table is read or
compacted. Unlike a watermarked aggregation, this is stateless and never drops a late reading.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plantwatch.concurrency import run_concurrently
from plantwatch.functions.times import BATCH_SECONDS, MICROS_PER_SECOND, period_start
from plantwatch.operators.keyed import sum_columns, get_top_n_per_key
from plantwatch.operators.readings import message_readings, parse_lines
from plantwatch.schemas import SNR_COLUMN
from plantwatch.storage.warehouse import Warehouse
from plantwatch.streaming.base import MicroBatchJob, cached

WINDOW_LENGTH = "10 seconds"
WINDOW_SLIDE = "2 seconds"


class PreviewJob(MicroBatchJob):
    """Stores the first readings of every 10-second batch, and prints them if `show` is set."""

    name = "preview"

    def __init__(self, warehouse: Warehouse, row_limit: int = 10, show: bool = False):
        super().__init__(warehouse)
        self._row_limit = row_limit
        self._show = show
        schema = f"""
            batch_start timestamp, place int, msg_offset bigint, equip_addr string, hse_id string,
            {SNR_COLUMN} float, inhome_wiring_flag int, mer_flag int
        """
        self.previews = self._table(
            "previews",
            schema,
            merge=lambda df: self._first(df.drop("place").distinct()),
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_start = period_start("received_at", BATCH_SECONDS)
        readings = message_readings(batch_df).withColumn("batch_start", batch_start)
        written = self.previews.append(self._first(readings), batch_id)
        if self._show:
            written.orderBy(F.desc("batch_start"), "place").show(
                self._row_limit, truncate=False
            )

    def result(self) -> DataFrame:
        return self.previews.read()

    def _first(self, readings: DataFrame) -> DataFrame:
        return get_top_n_per_key(
            readings, ["batch_start"], ["msg_offset"], self._row_limit
        )


class SlidingWindowJob(MicroBatchJob):
    """Counts readings per node in sliding windows over arrival time."""

    name = "sliding_windows"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = """
            window_start timestamp, node string, readings bigint, red_readings bigint, min_snr float
        """
        self.windows = self._table("windows", schema, merge=self._totals)

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        partial_aggs = message_readings(batch_df).select(
            F.window("received_at", WINDOW_LENGTH, WINDOW_SLIDE).start.alias(
                "window_start"
            ),
            "node",
            F.expr("1 AS readings"),
            F.expr("mer_flag AS red_readings"),
            F.expr(f"{SNR_COLUMN} AS min_snr"),
        )
        self.windows.append(self._totals(partial_aggs), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()

    @staticmethod
    def _totals(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("window_start", "node").agg(
            *sum_columns("readings", "red_readings"), F.expr("min(min_snr) AS min_snr")
        )


class MinuteHealthJob(MicroBatchJob):
    """Counts readings per node in one-minute event-time windows, based on poll time.

    A reading that arrives more than `allowed_seconds` after its poll time is counted separately as
    late. Late readings and those missing a timestamp are also written to `set_aside`.
    """

    name = "minute_health"

    def __init__(self, warehouse: Warehouse, allowed_seconds: int = 600):
        super().__init__(warehouse)
        self._allowed_micros = allowed_seconds * MICROS_PER_SECOND
        counts_ddl = "readings bigint, red_readings bigint, late_readings bigint"
        self.minutes = self._table(
            "minutes",
            f"node string, poll_minute timestamp, {counts_ddl}",
            merge=self._totals,
        )
        self.set_aside = self._table(
            "set_aside",
            f"""
            msg_offset bigint, received_at timestamp, poll_time timestamp, equip_addr string,
            node string, {SNR_COLUMN} float, mer_flag int
            """,
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("poll_time")
        projected = message_readings(batch_df).select(self.set_aside.schema.names)
        with cached(
            projected.withColumn("late", delay_micros > self._allowed_micros)
        ) as readings:
            partial_aggs = readings.filter("poll_time IS NOT NULL").select(
                "node",
                period_start("poll_time", 60).alias("poll_minute"),
                F.expr("int(NOT late) AS readings"),
                F.expr("IF(late, 0, mer_flag) AS red_readings"),
                F.expr("int(late) AS late_readings"),
            )
            run_concurrently(
                self.spark,
                lambda: self.minutes.append(self._totals(partial_aggs), batch_id),
                lambda: self.set_aside.append(
                    readings.filter("late IS NOT FALSE"), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.minutes.read()

    @staticmethod
    def _totals(partial_aggs: DataFrame) -> DataFrame:
        sum_exprs = sum_columns("readings", "red_readings", "late_readings")
        return partial_aggs.groupBy("node", "poll_minute").agg(*sum_exprs)


class SilentModemJob(MicroBatchJob):
    """Finds modems inactive for over `silence_seconds` as of the stream's latest arrival time."""

    name = "silent_modems"

    def __init__(self, warehouse: Warehouse, silence_seconds: int = 600):
        super().__init__(warehouse)
        self._silence_micros = silence_seconds * MICROS_PER_SECOND
        schema = """
            equip_addr string, last_seen_at timestamp, hse_id string, node string, mer_flag int
        """
        self.last_seen = self._keyed_table("last_seen", schema, key=["equip_addr"])

    def writer(self, source: DataFrame) -> DataStreamWriter:
        # Invalid lines also advance stream time, so they are grouped under a null modem key.
        modem_key = F.expr("IF(valid, equip_addr, NULL) AS equip_addr")
        event_struct = (
            "struct(received_at AS last_seen_at, msg_offset, hse_id, node, mer_flag)"
        )
        latest_events = (
            parse_lines(source)
            .groupBy(modem_key)
            .agg(F.expr(f"max({event_struct}) AS newest"))
        )
        return (
            super()
            .writer(latest_events.select("equip_addr", "newest.*"))
            .outputMode("update")
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        self.last_seen.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        modems = self.last_seen.read()
        last_seen = F.unix_micros("last_seen_at")
        stream_time = modems.agg(F.max(last_seen)).scalar()
        return modems.filter(
            F.col("equip_addr").isNotNull()
            & (stream_time - last_seen > self._silence_micros)
        )


class HeavyHitterJob(MicroBatchJob):
    """Finds the houses and modems that send at least `min_share` of all readings.

    The state is just two frequent-item sketches, whose count error is below a quarter of
    `min_share`. A reporting threshold of three quarters of `min_share` therefore gives no false
    negatives and excludes every source below half of `min_share`.
    """

    name = "chatty_sources"
    _SOURCES = {"house": "hse_id", "modem": "equip_addr"}

    def __init__(self, warehouse: Warehouse, min_share: float = 0.005):
        super().__init__(warehouse)
        if not 0 < min_share <= 1:
            raise ValueError(f"the share must lie between 0 and 1, not {min_share}")
        self._min_share = min_share
        self.sources = self._table(
            "sources", "kind string, source_id string, readings bigint"
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        top_k = int(2 / self._min_share) + 1
        max_items_tracked = int(12 / self._min_share)
        sketches = ", ".join(
            f"'{kind}', approx_top_k({column}, {top_k}, {max_items_tracked})"
            for kind, column in self._SOURCES.items()
        )
        readings = message_readings(source)
        summary = readings.selectExpr("count(*) AS total", f"map({sketches}) AS top")
        return super().writer(summary).outputMode("complete")

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        top_by_kind = batch_df.selectExpr("total", "explode(top) AS (kind, listed)")
        sources = top_by_kind.selectExpr(
            "total", "kind", "inline(listed) AS (source_id, readings)"
        )
        is_heavy_hitter = F.col("readings") >= F.col("total") * (0.75 * self._min_share)
        self.sources.replace(
            sources.filter(F.col("source_id").isNotNull() & is_heavy_hitter), batch_id
        )

    def result(self) -> DataFrame:
        return self.sources.read()
