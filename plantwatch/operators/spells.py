"""Sessionization: group a house's readings into sessions with no gap longer than a timeout.

The unit of work is a session fragment: some readings of one modem, in a session known to span at
least `first_at` to `last_at`. A fragment can be a single reading or a modem's partial aggregate for
a session, so a stream can keep open sessions as state in the same schema as new readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.times import MICROS_PER_SECOND, period_number
from plantwatch.operators.health import HOUSE_MODEM_KEYS, with_health_flag
from plantwatch.operators.keyed import join_skewed

SESSION_FRAGMENTS_DDL = """
    hse_id string, equip_addr string, first_at timestamp, last_at timestamp, readings bigint,
    msg_offset bigint, mer_flag int
"""


def to_session_fragments(readings: DataFrame) -> DataFrame:
    """Convert each reading to its own session fragment."""
    return readings.selectExpr(
        *HOUSE_MODEM_KEYS,
        "received_at AS first_at",
        "received_at AS last_at",
        "1L AS readings",
        "msg_offset",
        "mer_flag",
    )


def merge_session_fragments(fragments: DataFrame, timeout_seconds: int) -> DataFrame:
    """Merge into one fragment per house modem and session, with `first_at` as the session start.

    A gap longer than the timeout cannot fit inside a timeout-sized period, so gaps are only checked
    between periods. The windows then hold one row per period, regardless of the house's traffic.
    """
    binned = fragments.withColumn("period", period_number("last_at", timeout_seconds))
    asc_window = Window.partitionBy("hse_id").orderBy("period")
    desc_window = Window.partitionBy("hse_id").orderBy(F.desc("period"))
    # A multi-period fragment is binned by its last period, so propagate its start to earlier ones.
    periods = binned.groupBy("hse_id", "period").agg(
        F.min(F.min("first_at")).over(desc_window).alias("first_at"),
        F.expr("max(last_at) AS last_at"),
    )
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(asc_window)
    )
    continues_session = gap_micros <= timeout_seconds * MICROS_PER_SECOND
    new_session_start = F.when(continues_session, None).otherwise(F.col("first_at"))
    session_starts = periods.withColumn("opening", new_session_start).select(
        "hse_id", "period", F.max("opening").over(asc_window).alias("first_at")
    )
    per_period = binned.groupBy(*HOUSE_MODEM_KEYS, "period").agg(
        *_fragment_aggregates()
    )
    by_modem_session = join_skewed(
        per_period, session_starts, ["hse_id", "period"]
    ).groupBy(*HOUSE_MODEM_KEYS, "first_at")
    return by_modem_session.agg(*_fragment_aggregates())


def compute_session_totals(merged_fragments: DataFrame) -> DataFrame:
    """Aggregate `merge_session_fragments` output to counts and a final flag per house and session."""
    counts = merged_fragments.groupBy("hse_id", "first_at").agg(
        F.expr("max(last_at) AS last_at"),
        F.expr("sum(readings) AS readings"),
        F.expr("count(*) AS modems"),
        F.expr("sum(mer_flag) AS red"),
    )
    return with_health_flag(counts)


def _fragment_aggregates() -> list[Column]:
    return [
        F.expr("max(last_at) AS last_at"),
        F.expr("sum(readings) AS readings"),
        F.expr("max(msg_offset) AS msg_offset"),
        F.expr("max_by(mer_flag, msg_offset) AS mer_flag"),
    ]
