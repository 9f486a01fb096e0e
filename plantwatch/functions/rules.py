"""The two fault rules, and the majority rule that turns counts into a red or green flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.schemas import SNR_COLUMN

# Thresholds for the bad-wiring rule, the bad-device (low SNR) rule and the rollup.
WIRING_MIN_ICFR = 4
WIRING_MAX_RIPPLES = 2
WIRING_MIN_TAP_9 = -10
WIRING_MIN_TAP_10 = -15
SNR_LIMIT = 32
RED_RATIO_THRESHOLD = 0.5


def has_bad_wiring() -> Column:
    """Check for a strong echo close to the modem, which indicates faulty in-home wiring."""
    return F.expr(
        f"cm_icfr >= {WIRING_MIN_ICFR} AND ripples <= {WIRING_MAX_RIPPLES}"
        f" AND pre_eq_tap_9 >= {WIRING_MIN_TAP_9} AND pre_eq_tap_10 >= {WIRING_MIN_TAP_10}"
    )


def has_low_snr() -> Column:
    """Check for a signal-to-noise ratio too low for reliable service (a "red" reading)."""
    return F.expr(f"{SNR_COLUMN} < {SNR_LIMIT}")


def is_mostly_red(red_count: str = "red", total_count: str = "modems") -> Column:
    """Check that `red_count` is at least half of `total_count` (both SQL). Ties count as red."""
    return F.expr(f"{red_count} >= {total_count} * {RED_RATIO_THRESHOLD}D")


def health_flag(red_count: str = "red", total_count: str = "modems") -> Column:
    """Return `is_mostly_red` in its stored form: 1.0 for red, 0.0 for green."""
    return is_mostly_red(red_count, total_count).cast("float")


def map_colour() -> Column:
    """Return a device's map `colour`. Devices that were never flagged are green."""
    return F.expr("IF(mer_flag = 1, 'red', 'green') AS colour")
