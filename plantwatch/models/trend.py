"""Linear SNR trends per modem, to detect a degrading modem before it turns red."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.times import SECONDS_PER_DAY, timestamp_literal
from plantwatch.operators.readings import build_snr_history
from plantwatch.schemas import SNR_COLUMN

# Modems whose clock was reset report timestamps long before this cutoff.
DEFAULT_SINCE = "2024-01-01 00:00:00"
MIN_READINGS = 5


def compute_snr_trends(
    readings: DataFrame, since: datetime | str = DEFAULT_SINCE, days_ahead: float = 7
) -> DataFrame:
    """Fit a least-squares line per modem; evaluate it at the last poll and `days_ahead` later."""
    start = timestamp_literal(since)
    day = (F.unix_seconds("poll_time") - F.unix_seconds(start)) / SECONDS_PER_DAY
    points = build_snr_history(readings).filter(F.col("poll_time") >= start)
    points = points.select(
        "equip_addr", day.alias("day"), F.expr(f"double({SNR_COLUMN}) AS snr")
    )
    trends = points.groupBy("equip_addr").agg(
        F.expr("count(*) AS readings"),
        F.expr("avg(snr) AS mean_snr"),
        F.expr("IF(min(snr) = max(snr), 0, regr_slope(snr, day)) AS slope"),
        F.expr("max(day) - avg(day) AS days_past_mean"),
    )
    current_snr = F.expr("mean_snr + slope * days_past_mean")
    return trends.filter(F.col("readings") >= MIN_READINGS).select(
        "equip_addr",
        "readings",
        current_snr.alias("current_snr"),
        (current_snr + F.col("slope") * days_ahead).alias("projected_snr"),
    )
